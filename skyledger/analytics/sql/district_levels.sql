-- uses: day_values
WITH RECURSIVE polish(sweep, district, date, temp, level, effect) AS (
    SELECT 0, district, date, temp, 0::DOUBLE, 0::DOUBLE FROM day_values
    UNION ALL
    SELECT sweep + 1, district, date, temp, new_level, median(temp - new_level) OVER (PARTITION BY date)
    FROM (SELECT *, median(temp - effect) OVER (PARTITION BY district) AS new_level FROM polish)
    WHERE sweep < 10
)
SELECT district, count(*) AS days, median(temp) AS raw_median, any_value(level) AS level
FROM polish
WHERE sweep = 10
GROUP BY district
