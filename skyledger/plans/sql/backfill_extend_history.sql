-- uses: listed
WITH anchors AS (
    SELECT name, min(timestamp) IS NULL AS cold,
        floor(epoch(coalesce(min(timestamp), TIMESTAMPTZ '2024-03-30 03:00:00+07')) / 3600) AS hours
    FROM listed LEFT JOIN merged_observations ON district = name
    GROUP BY name
)
SELECT name, step, cold, to_timestamp(hours * 3600) AS anchor,
    to_timestamp((hours - 3 * step) * 3600) AS requested_at
FROM (SELECT *, unnest(range(1, 41))::INT AS step FROM anchors)
