-- uses: places
place_queries AS (
    SELECT name, format('lat={}&lon={}', texts[1], texts[2]) AS position
    FROM (
        SELECT name, [
            CASE WHEN contains(degrees::VARCHAR, 'e')
                THEN rtrim(degrees::VARCHAR::DECIMAL(38, 36)::VARCHAR, '0')
                ELSE degrees::VARCHAR END
            FOR degrees IN [lat, lon]
        ] AS texts
        FROM places
    )
)
