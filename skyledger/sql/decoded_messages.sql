-- Bodies are read from their hexadecimal text, one field per step of the recursion.
frames AS (
    SELECT *,
        CASE
            WHEN msg_value IS NULL THEN 'null_value'
            WHEN octet_length(msg_value) < 5 THEN 'short_frame'
            WHEN NOT starts_with(hex(msg_value), '00') THEN 'bad_magic'
        END AS fault,
        CASE WHEN fault IS NULL THEN ('0x' || hex(msg_value)[3:10])::BIGINT END AS schema_id
    FROM topic_messages
    WHERE topic = 'weather_topic'
),
layouts AS (
    SELECT schema_id, version,
        schema_text ->> '$.fields[*].name' AS names, schema_text ->> '$.fields[*].type' AS types
    FROM schema_versions
    WHERE subject = 'weather_topic-value'
),
body_steps(msg_partition, msg_offset, types, rest, cells) AS (
    SELECT msg_partition, msg_offset, types, hex(msg_value)[11:], []::VARCHAR[]
    FROM frames JOIN layouts USING (schema_id)
    UNION ALL
    SELECT msg_partition, msg_offset, types[2:], rest[used + 1:], list_append(cells, cell)
    FROM (
        SELECT *,
            if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) AS number,
            CASE types[1] WHEN 'float' THEN 8 WHEN 'int' THEN len(varint)
                ELSE len(varint) + 2 * number END AS used,
            CASE types[1]
                WHEN 'float' THEN
                    unhex(lpad(rest[7:8] || rest[5:6] || rest[3:4] || rest[1:2], 8, '0'))
                        ::BIT::FLOAT::VARCHAR
                WHEN 'int' THEN try_cast(number AS INT)::VARCHAR
                ELSE if(number >= 0, try(decode(unhex(rest[len(varint) + 1:used]))), NULL)
            END AS cell
        FROM (
            SELECT *, list_sum([
                (('0x' || byte)::BIGINT % 128) << (7 * i - 7)
                FOR byte, i IN regexp_extract_all(varint, '..')
            ])::BIGINT AS zigzag
            FROM (
                SELECT *, regexp_extract(rest, '^([89A-F].){0,4}[0-7].') AS varint
                FROM body_steps
                WHERE len(types) > 0
            )
        )
    )
    WHERE cell IS NOT NULL AND used <= len(rest)
),
checked_messages AS (
    SELECT frames.*, version, if(cells IS NULL, NULL, map(names, cells)) AS field,
        coalesce(fault, CASE WHEN names IS NULL THEN 'unknown_schema'
            WHEN cells IS NULL THEN 'bad_body' END) AS reason
    FROM frames
    LEFT JOIN layouts USING (schema_id)
    LEFT JOIN (FROM body_steps WHERE len(types) = 0) USING (msg_partition, msg_offset)
),
decoded_messages AS (
    SELECT {part: msg_partition, position: msg_offset, sent: msg_time, version: version, field: field}
            AS origin,
        field['district'] AS district, field['timestamp'] AS timestamp,
        field['sunrise'] AS sunrise, field['sunset'] AS sunset, field['temp']::FLOAT AS temp,
        field['feels_like']::FLOAT AS feels_like, field['pressure']::FLOAT AS pressure,
        field['humidity']::INT AS humidity, field['clouds']::INT AS clouds,
        field['visibility']::INT AS visibility, field['wind_speed']::FLOAT AS wind_speed,
        field['wind_deg']::INT AS wind_deg, field['weather_main'] AS weather_main,
        field['weather_description'] AS weather_description, field['weather_id']::INT AS weather_id,
        field['dew_point']::FLOAT AS dew_point
    FROM checked_messages
    WHERE reason IS NULL
),
landed AS (
    SELECT * REPLACE (
        CASE
            WHEN regexp_full_match(timestamp, '[\d-]{10}T[\d:.]+(Z|[+-]\d\d:\d\d)')
                THEN try_cast(timestamp AS TIMESTAMPTZ)
            WHEN regexp_full_match(timestamp, '[\d-]{10}T[\d:.]+')
                THEN try_cast(timestamp AS TIMESTAMP) AT TIME ZONE 'Asia/Ho_Chi_Minh'
        END AS timestamp
    )
    FROM decoded_messages
)
