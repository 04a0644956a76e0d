list_entries AS (
    SELECT list_id, received_at, position::INT AS position,
        if(json_type(entry, '$.name') = 'VARCHAR', entry ->> '$.name', NULL) AS name,
        if(regexp_matches(entry -> '$.lat', '^-?\d'), (entry ->> '$.lat')::DOUBLE, NULL) AS lat,
        if(regexp_matches(entry -> '$.lon', '^-?\d'), (entry ->> '$.lon')::DOUBLE, NULL) AS lon,
        coalesce(name IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180, false) AS usable
    FROM (
        SELECT *, unnest(entries) AS entry, unnest(range(len(entries))) AS position
        FROM (SELECT *, if(json_valid(body), body -> '$[*]', NULL) AS entries FROM location_lists)
    )
)
