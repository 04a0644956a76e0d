-- uses: backfill_grid, last_answers, published
SELECT step, published.* EXCLUDE (origin)
FROM backfill_grid
JOIN last_answers USING (name, requested_at)
JOIN published ON origin.feed = 'history' AND origin.id = response_id
