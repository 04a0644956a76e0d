WITH peaks AS (
    SELECT date, district, temp AS max_temp, timestamp AS reached_at
    FROM merged_observations
    WHERE date IS NOT NULL AND temp BETWEEN -90 AND 60 AND district IN (SELECT name FROM locations)
    QUALIFY row_number() OVER (PARTITION BY date, district ORDER BY temp DESC, timestamp NULLS LAST) = 1
)
SELECT date, (row_number() OVER (PARTITION BY date ORDER BY max_temp DESC, district))::INT AS position,
    district, max_temp, reached_at
FROM peaks
QUALIFY position <= 10
