SELECT *, count(*) OVER (PARTITION BY district) AS seen
FROM raw_observations
WHERE timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY district ORDER BY raw_observations DESC) = 1
