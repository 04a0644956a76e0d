pooled AS (
    SELECT * EXCLUDE (date), true AS stored FROM merged_observations WHERE timestamp IS NOT NULL
    UNION ALL
    SELECT *, false FROM raw_observations WHERE timestamp IS NOT NULL
)
