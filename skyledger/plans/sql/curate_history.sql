-- uses: listed, pooled
WITH folds AS (
    SELECT name, trim(regexp_replace(replace(lower(strip_accents(name)), 'đ', 'd'), '[\s\pZ]+', ' ', 'g'))
        AS folded
    FROM (FROM listed UNION SELECT district FROM pooled)
),
matches AS (
    SELECT spelled.name AS district,
        CASE WHEN bool_or(known.name = spelled.name) THEN spelled.name
            WHEN count(*) = 1 THEN min(known.name) END AS name
    FROM folds AS spelled
    JOIN (FROM folds SEMI JOIN listed USING (name)) AS known USING (folded)
    GROUP BY spelled.name
)
SELECT name, to_timestamp(floor((epoch_us(timestamp) + 25200e6) / 10800e6) * 10800 - 25200) AS slot,
    count(*) OVER (PARTITION BY name, slot) AS candidates, pooled.* EXCLUDE (stored)
FROM pooled JOIN matches USING (district)
WHERE name IS NOT NULL AND temp BETWEEN -90 AND 60 AND dew_point BETWEEN -90 AND 60
    AND feels_like BETWEEN -110 AND 80 AND pressure BETWEEN 850 AND 1100
    AND humidity BETWEEN 1 AND 100 AND clouds BETWEEN 0 AND 100 AND visibility >= 0
    AND wind_speed BETWEEN 0 AND 120 AND wind_deg BETWEEN 0 AND 360
QUALIFY row_number() OVER (
    PARTITION BY name, slot
    ORDER BY timestamp, stored, (
        district, sunrise, sunset, temp, feels_like, pressure, humidity, clouds, visibility,
        wind_speed, wind_deg, weather_main, weather_description, weather_id, dew_point
    ) DESC
) = 1
