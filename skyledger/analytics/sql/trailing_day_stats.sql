SELECT DISTINCT ON (district, timestamp) district, timestamp, count(*) OVER period AS readings,
    min(temp) OVER period AS min_temp, avg(temp) OVER period AS mean_temp,
    max(temp) OVER period AS max_temp
FROM merged_observations
WHERE timestamp IS NOT NULL AND temp BETWEEN -90 AND 60
WINDOW period AS (
    PARTITION BY district ORDER BY epoch_us(timestamp) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
