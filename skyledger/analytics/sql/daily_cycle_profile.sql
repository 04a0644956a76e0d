SELECT district, (hour(timestamp AT TIME ZONE 'Asia/Ho_Chi_Minh') // 3 * 3)::INT AS local_hour,
    count(*) AS readings, avg(temp) AS mean_temp, quantile_cont(temp::DOUBLE, 0.1) AS p10_temp,
    quantile_cont(temp::DOUBLE, 0.5) AS median_temp, quantile_cont(temp::DOUBLE, 0.9) AS p90_temp,
    count(*) FILTER (weather_id BETWEEN 200 AND 599) / count(*) AS wet_share
FROM merged_observations
WHERE timestamp IS NOT NULL AND temp BETWEEN -90 AND 60
GROUP BY ALL
