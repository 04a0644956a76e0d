SELECT district, timestamp, array_to_string(faults, ',') AS violations,
    list_count(faults)::INT AS violation_count
FROM (
    SELECT *, [
        if(timestamp IS NOT NULL, NULL, 'timestamp'),
        if(temp BETWEEN -90 AND 60, NULL, 'temp'),
        if(feels_like BETWEEN -110 AND 80, NULL, 'feels_like'),
        if(pressure BETWEEN 850 AND 1100, NULL, 'pressure'),
        if(humidity BETWEEN 1 AND 100, NULL, 'humidity'),
        if(clouds BETWEEN 0 AND 100, NULL, 'clouds'),
        if(visibility >= 0, NULL, 'visibility'),
        if(wind_speed BETWEEN 0 AND 120, NULL, 'wind_speed'),
        if(wind_deg BETWEEN 0 AND 360, NULL, 'wind_deg'),
        if(dew_point BETWEEN -90 AND 60, NULL, 'dew_point')
    ] AS faults
    FROM raw_observations
)
WHERE violation_count > 0
