-- uses: pooled
SELECT district, timestamp, count(*) FILTER (stored) AS stored_copies,
    count(*) FILTER (NOT stored) AS raw_copies,
    count(DISTINCT struct_pack(*COLUMNS(* EXCLUDE (stored)))) AS versions,
    concat_ws(',',
        if(count(DISTINCT sunrise) > 1, 'sunrise', NULL),
        if(count(DISTINCT sunset) > 1, 'sunset', NULL),
        if(count(DISTINCT temp) > 1, 'temp', NULL),
        if(count(DISTINCT feels_like) > 1, 'feels_like', NULL),
        if(count(DISTINCT pressure) > 1, 'pressure', NULL),
        if(count(DISTINCT humidity) > 1, 'humidity', NULL),
        if(count(DISTINCT clouds) > 1, 'clouds', NULL),
        if(count(DISTINCT visibility) > 1, 'visibility', NULL),
        if(count(DISTINCT wind_speed) > 1, 'wind_speed', NULL),
        if(count(DISTINCT wind_deg) > 1, 'wind_deg', NULL),
        if(count(DISTINCT weather_main) > 1, 'weather_main', NULL),
        if(count(DISTINCT weather_description) > 1, 'weather_description', NULL),
        if(count(DISTINCT weather_id) > 1, 'weather_id', NULL),
        if(count(DISTINCT dew_point) > 1, 'dew_point', NULL)
    ) AS differing
FROM pooled
GROUP BY district, timestamp
HAVING count(*) > 1
