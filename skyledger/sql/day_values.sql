day_values AS (
    SELECT district, date, avg(temp) AS temp
    FROM merged_observations
    WHERE date IS NOT NULL AND temp BETWEEN -90 AND 60
    GROUP BY ALL
)
