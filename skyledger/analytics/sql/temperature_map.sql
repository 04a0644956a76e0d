-- uses: places, day_values
WITH grid_rows AS (
    SELECT *, round(lat * 20)::INT + unnest([-3, -2, -1, 0, 1, 2, 3]) AS grid_y,
        if(abs(lat) < 60, 6, 3600) AS width
    FROM places
),
near AS (
    SELECT name, grid_y, ((grid_column + 10800) % 7200 - 3600)::INT AS grid_x,
        round(2 * 6371000 * asin(least(1, sqrt(
            sin(radians(grid_y / 20 - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(grid_y / 20)) * sin(radians(grid_x / 20 - lon) / 2) ** 2
        )))) AS distance
    FROM (SELECT *, round(lon * 20)::INT + unnest(range(-width, width)) AS grid_column FROM grid_rows)
    WHERE abs(grid_y) <= 1800
)
SELECT date, grid_y, grid_x, count(*) AS places,
    sum(temp / greatest(distance, 100) ** 2) / sum(1 / greatest(distance, 100) ** 2) AS temp
FROM near JOIN day_values ON district = name
WHERE distance <= 10000
GROUP BY ALL
