-- uses: place_pairs
SELECT name, (row_number() OVER (PARTITION BY name ORDER BY distance_m, neighbour))::INT AS position,
    neighbour, distance_m
FROM place_pairs
WHERE distance_m <= 50000
QUALIFY position <= 5
