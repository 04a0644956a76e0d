WITH readings AS (
    SELECT district, epoch_us(timestamp) + 25200000000 AS micros, avg(temp) AS temp
    FROM merged_observations
    WHERE timestamp IS NOT NULL AND temp BETWEEN -90 AND 60
    GROUP BY ALL
),
grid AS (
    SELECT district, 10800000000 * unnest(generate_series(
        ceil(min(micros) / 10800e6)::BIGINT, floor(max(micros) / 10800e6)::BIGINT
    )) AS micros
    FROM readings
    GROUP BY district
),
bracketed AS (
    SELECT grid.*, earlier.temp AS first_temp, later.temp AS last_temp,
        later.micros - earlier.micros AS gap, grid.micros - earlier.micros AS elapsed
    FROM grid
    ASOF JOIN readings AS earlier ON earlier.district = grid.district AND earlier.micros <= grid.micros
    ASOF JOIN readings AS later ON later.district = grid.district AND later.micros >= grid.micros
)
SELECT district, to_timestamp(micros // 1000000 - 25200) AS instant,
    CASE WHEN gap = 0 THEN first_temp
        WHEN gap <= 43200e6 THEN first_temp + (last_temp - first_temp) * (elapsed / gap) END AS temp,
    CASE WHEN gap = 0 THEN 'observed' WHEN gap <= 43200e6 THEN 'interpolated' ELSE 'missing' END AS kind
FROM bracketed
