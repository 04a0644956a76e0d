-- uses: listed
backfill_grid AS (
    SELECT name, unnest(range(1, 41))::INT AS step, cold, to_timestamp(hours * 3600) AS anchor,
        to_timestamp((hours - 3 * unnest(range(1, 41))) * 3600) AS requested_at
    FROM (
        SELECT name, max(timestamp) IS NULL AS cold,
            floor(epoch(coalesce(max(timestamp), TIMESTAMPTZ '2024-03-30 03:00:00+07')) / 3600) AS hours
        FROM listed LEFT JOIN weather_data ON district = name
        GROUP BY name
    )
)
