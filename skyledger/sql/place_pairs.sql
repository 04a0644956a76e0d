-- uses: places
-- Half a degree of latitude is more than the 50 km that any statement asks about.
place_pairs AS (
    SELECT here.name, there.name AS neighbour,
        round(2 * 6371000 * asin(least(1, sqrt(
            sin(radians(there.lat - here.lat) / 2) ** 2
            + cos(radians(here.lat)) * cos(radians(there.lat))
            * sin(radians(there.lon - here.lon) / 2) ** 2
        ))))::INT AS distance_m
    FROM places AS here
    JOIN places AS there
        ON there.lat BETWEEN here.lat - 0.5 AND here.lat + 0.5 AND there.name <> here.name
)
