SELECT district, date, count(*) AS observations,
    min(temp) FILTER (temp BETWEEN -90 AND 60) AS min_temp,
    max(temp) FILTER (temp BETWEEN -90 AND 60) AS max_temp,
    max(dew_point) FILTER (dew_point BETWEEN -90 AND 60) AS max_dew_point,
    max(timestamp) AS last_reading
FROM merged_observations
WHERE date IS NOT NULL
GROUP BY ALL
