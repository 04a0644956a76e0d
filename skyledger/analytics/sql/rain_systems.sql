-- uses: place_pairs, readings
WITH RECURSIVE cells AS (
    SELECT *, row_number() OVER (ORDER BY slot, name) AS id
    FROM (
        SELECT DISTINCT name, slot, slot_number
        FROM readings JOIN places ON name = district
        WHERE weather_id BETWEEN 200 AND 599
    )
),
links AS MATERIALIZED (
    SELECT here.id AS src, there.id AS dst
    FROM cells AS here
    JOIN place_pairs ON place_pairs.name = here.name AND distance_m <= 5000
    JOIN cells AS there ON there.name = neighbour AND there.slot = here.slot
    UNION ALL
    SELECT here.id, there.id
    FROM (SELECT id, name, slot_number + unnest([-1, 1]) AS slot_number FROM cells) AS here
    JOIN cells AS there USING (name, slot_number)
),
labels(id, system) USING KEY (id) AS (
    SELECT id, id FROM cells
    UNION ALL
    SELECT dst, min(changed.system)
    FROM labels AS changed
    JOIN links ON src = changed.id
    JOIN recurring.labels AS known ON known.id = dst AND changed.system < known.system
    GROUP BY dst
)
SELECT min(slot) AS first_slot, arg_min(name, id) AS origin, max(slot) AS last_slot, count(*) AS cells,
    count(DISTINCT name) AS places
FROM cells JOIN labels USING (id)
GROUP BY system
