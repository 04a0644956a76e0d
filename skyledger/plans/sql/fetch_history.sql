-- uses: backfill_grid, place_queries, last_answers
SELECT name, step, requested_at,
    '/3.0/onecall/timemachine?' || position || '&dt=' || epoch(requested_at)::BIGINT
        || '&units=metric' AS path,
    response_id, status, fetched_at, status IS NOT DISTINCT FROM 200 AS ok
FROM backfill_grid
LEFT JOIN place_queries USING (name)
LEFT JOIN last_answers USING (name, requested_at)
