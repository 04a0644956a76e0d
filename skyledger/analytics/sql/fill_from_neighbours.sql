-- uses: place_pairs, day_values
WITH RECURSIVE valued(date, name, temp, fill_round, sources) USING KEY (date, name) AS (
    SELECT date, name, temp, 0, 0::BIGINT FROM day_values JOIN places ON name = district
    UNION ALL
    SELECT wave.date, neighbour, avg(wave.temp), max(wave.fill_round) + 1, count(*)
    FROM valued AS wave
    JOIN place_pairs ON place_pairs.name = wave.name AND distance_m <= 3000
    ANTI JOIN recurring.valued AS known ON known.date = wave.date AND known.name = neighbour
    GROUP BY wave.date, neighbour
)
SELECT *
FROM (SELECT unnest((SELECT list(DISTINCT date) FROM day_values)) AS date, name FROM places)
LEFT JOIN valued USING (date, name)
WHERE fill_round IS DISTINCT FROM 0
