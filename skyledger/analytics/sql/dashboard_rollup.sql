-- uses: places
WITH placed AS (
    SELECT date_trunc('week', date)::DATE AS week, district, temp, weather_id,
        coalesce(floor(lat)::INT || ':' || floor(lon)::INT, 'unplaced') AS cell
    FROM merged_observations LEFT JOIN places ON name = district
    WHERE date IS NOT NULL AND temp BETWEEN -90 AND 60
)
SELECT CASE grouping(week, cell, district)
        WHEN 0 THEN 'district' WHEN 1 THEN 'cell' WHEN 3 THEN 'week' ELSE 'all' END AS level,
    week, cell, district, count(*) AS readings,
    count(*) FILTER (weather_id BETWEEN 200 AND 599) AS wet_readings,
    count(DISTINCT district) AS districts,
    min(temp) AS min_temp, avg(temp) AS mean_temp, max(temp) AS max_temp
FROM placed
GROUP BY ROLLUP (week, cell, district)
HAVING readings > 0
