-- uses: responses
-- A wrapped historical body is read twice: as it stands, and from inside its data array.
response_roots AS (
    SELECT *, false AS wrapped, doc AS root FROM responses
    UNION ALL
    SELECT *, true, doc -> '$.data[0]'
    FROM responses
    WHERE feed = 'history' AND json_type(doc, '$.data') = 'ARRAY'
),
response_members AS (
    SELECT *,
        [if(starts_with(j, '"'), j ->> '$', NULL) FOR j IN json_extract(root,
            ['$.name', '$.weather[0].main', '$.weather[0].description']
        )] AS texts,
        [if(regexp_full_match(j, '\d{1,10}'), to_timestamp(j::BIGINT), NULL) FOR j IN if(feed = 'current',
            json_extract(root, ['$.dt', '$.sys.sunrise', '$.sys.sunset']),
            json_extract(root, ['$.dt', '$.sunrise', '$.sunset'])
        )] AS instants,
        [if(regexp_matches(j, '^-?\d'), if(abs(j::DOUBLE) <= 3.4028235e38, j::DOUBLE, NULL), NULL)
            FOR j IN if(feed = 'current',
                json_extract(root, ['$.main.temp', '$.main.feels_like', '$.main.pressure', '$.wind.speed']),
                json_extract(root, ['$.temp', '$.feels_like', '$.pressure', '$.wind_speed', '$.dew_point'])
        )] AS numbers,
        [if(regexp_full_match(j, '-?\d+'), try_cast(j::VARCHAR AS INT), NULL) FOR j IN if(feed = 'current',
            json_extract(root,
                ['$.main.humidity', '$.clouds.all', '$.visibility', '$.wind.deg', '$.weather[0].id']),
            json_extract(root,
                ['$.humidity', '$.clouds', '$.visibility', '$.wind_deg', '$.weather[0].id'])
        )] AS integers,
        CASE WHEN integers[1] > 0 AND numbers[1] <> -237.7
            THEN 17.27 * numbers[1] / (237.7 + numbers[1]) + ln(integers[1] / 100) END AS gamma
    FROM response_roots
),
response_records AS (
    SELECT feed, response_id, name, requested_at, fetched_at, status, doc, wrapped,
        {
            district: if(feed = 'current', texts[1], name),
            timestamp: if(feed = 'current', fetched_at, instants[1]),
            sunrise: instants[2], sunset: instants[3],
            temp: numbers[1]::FLOAT, feels_like: numbers[2]::FLOAT, pressure: numbers[3]::FLOAT,
            humidity: integers[1], clouds: integers[2], visibility: integers[3],
            wind_speed: numbers[4]::FLOAT, wind_deg: integers[4],
            weather_main: texts[2], weather_description: texts[3], weather_id: integers[5],
            dew_point: if(
                feed = 'current', round_even(237.7 * gamma / (17.27 - gamma), 2), numbers[5]
            )::FLOAT
        } AS record,
        [key FOR key IN json_keys(to_json(record)) IF (to_json(record) ->> key) IS NULL] AS bad_fields,
        CASE
            WHEN status IS NULL THEN 'no_answer'
            WHEN status <> 200 THEN 'bad_status'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN len(bad_fields) > 0 THEN 'bad_fields'
        END AS reason
    FROM response_members
)
