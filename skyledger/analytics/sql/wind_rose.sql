SELECT district,
    if(wind_speed < 0.5, 'calm',
        ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][round(wind_deg / 45)::INT + 1]) AS sector,
    count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY district) AS share,
    avg(wind_speed) AS mean_speed, max(wind_speed) AS max_speed
FROM merged_observations
WHERE wind_speed BETWEEN 0 AND 120 AND wind_deg BETWEEN 0 AND 360
GROUP BY district, sector
