-- uses: place_pairs
WITH RECURSIVE labels(name, cluster) USING KEY (name) AS (
    SELECT name, name FROM places
    UNION ALL
    SELECT neighbour, min(changed.cluster)
    FROM labels AS changed
    JOIN place_pairs ON place_pairs.name = changed.name AND distance_m <= 3000
    JOIN recurring.labels AS known ON known.name = neighbour AND changed.cluster < known.cluster
    GROUP BY neighbour
)
SELECT *, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM labels
