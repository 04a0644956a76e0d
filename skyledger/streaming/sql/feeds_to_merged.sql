-- uses: published
SELECT * EXCLUDE (origin) REPLACE (origin.name AS district, origin.instant AS timestamp),
    (origin.instant AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE AS date
FROM published
WHERE origin.name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY origin.name, origin.instant
    ORDER BY (
        sunrise, sunset, temp, feels_like, pressure, humidity, clouds, visibility,
        wind_speed, wind_deg, weather_main, weather_description, weather_id, dew_point
    ) DESC
) = 1
