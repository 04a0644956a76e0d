WITH hot_days AS (
    SELECT district, date, max(feels_like) AS high,
        date - (row_number() OVER (PARTITION BY district ORDER BY date))::INT AS spell
    FROM merged_observations
    WHERE date IS NOT NULL AND feels_like BETWEEN -110 AND 80
    GROUP BY district, date
    HAVING high >= 35
)
SELECT district, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS days,
    max(high) AS peak, first(date ORDER BY high DESC, date) AS peak_date
FROM hot_days
GROUP BY district, spell
HAVING days >= 3
