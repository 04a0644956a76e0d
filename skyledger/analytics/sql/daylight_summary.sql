WITH parsed AS (
    SELECT *, [
        if(regexp_matches(text, 'T.*(Z|[+-]\d\d:\d\d)$'), try_cast(text AS TIMESTAMPTZ), NULL)
        FOR text IN [sunrise, sunset]
    ] AS sun, timestamp >= sun[1] AND timestamp < sun[2] AS by_day
    FROM merged_observations
    WHERE timestamp IS NOT NULL AND date IS NOT NULL AND temp BETWEEN -90 AND 60
)
SELECT district, date, max(epoch_us(sun[2]) - epoch_us(sun[1])) // 1000000 AS day_seconds,
    count(*) FILTER (by_day) AS day_readings, count(*) FILTER (NOT by_day) AS night_readings,
    avg(temp) FILTER (by_day) AS day_temp, avg(temp) FILTER (NOT by_day) AS night_temp
FROM parsed
WHERE sun[1] < sun[2]
GROUP BY ALL
