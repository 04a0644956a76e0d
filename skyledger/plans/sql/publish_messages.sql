WITH fields AS (
    SELECT district, timestamp,
        [hex(text) FOR text IN [
            district, ISO_TEXT(timestamp, 'Asia/Ho_Chi_Minh'), sunrise, sunset,
            weather_main, weather_description
        ]] AS texts,
        [array_to_string(list_reverse(regexp_extract_all(hex(number::BIT::BLOB), '..')), '')
            FOR number IN [temp, feels_like, pressure, wind_speed, dew_point]] AS floats,
        [if(number < 0, -2 * number - 1, 2 * number) FOR number IN
            [len(text) // 2 FOR text IN texts] || [humidity, clouds, visibility, wind_deg, weather_id]
        ] AS zigzags,
        [array_to_string([
            printf('%02x', (zigzag >> shift) % 128 + if(zigzag >> shift > 127, 128, 0))
            FOR shift IN [0, 7, 14, 21, 28] IF shift = 0 OR zigzag >> shift > 0
        ], '') FOR zigzag IN zigzags] AS varints
    FROM raw_observations
    WHERE timestamp IS NOT NULL
)
SELECT district, timestamp, lower(concat(
    '0000000001',
    varints[1], texts[1], varints[2], texts[2], varints[3], texts[3], varints[4], texts[4],
    floats[1], floats[2], floats[3], varints[7], varints[8], varints[9], floats[4], varints[10],
    varints[5], texts[5], varints[6], texts[6], varints[11], floats[5]
)) AS value_hex
FROM fields
