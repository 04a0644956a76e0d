-- uses: backfill_grid, places
WITH requests AS (
    SELECT name, step, bool_or(timestamp = requested_at) AS exact
    FROM backfill_grid
    SEMI JOIN places USING (name)
    LEFT JOIN weather_data ON district = name
        AND floor((epoch(timestamp) + 25200) / 10800) = floor((epoch(requested_at) + 25200) / 10800)
    GROUP BY name, step
)
SELECT name, count(*) AS requests, count(*) FILTER (exact) AS stored,
    count(*) FILTER (NOT exact) AS covered, count(*) FILTER (exact IS NULL) AS needed
FROM requests
GROUP BY name
