-- uses: dated_raw
WITH latest AS (
    FROM (SELECT *, false AS raw FROM merged_observations UNION ALL SELECT *, true FROM dated_raw)
    WHERE timestamp IS NOT NULL AND date IS NOT NULL AND temp BETWEEN -90 AND 60
    QUALIFY row_number() OVER (PARTITION BY date, district, timestamp ORDER BY raw DESC, temp DESC) = 1
)
SELECT district, date, count(*) AS readings, min(temp) AS min_temp, avg(temp) AS mean_temp,
    max(temp) AS max_temp, date IN (SELECT date FROM latest WHERE raw) AS refreshed
FROM latest
GROUP BY district, date
