-- uses: dated_raw
WITH versions AS (
    SELECT *, 0 AS rank FROM merged_observations
    UNION ALL
    SELECT *, 1 FROM dated_raw WHERE timestamp IS NOT NULL
)
SELECT * EXCLUDE (rank)
FROM versions
QUALIFY timestamp IS NULL OR max(rank) OVER (PARTITION BY date) = 0 OR row_number() OVER (
    PARTITION BY date, district, timestamp
    ORDER BY (
        rank, sunrise, sunset, temp, feels_like, pressure, humidity, clouds, visibility,
        wind_speed, wind_deg, weather_main, weather_description, weather_id, dew_point
    ) DESC
) = 1
