listed AS (SELECT DISTINCT name FROM locations WHERE name IS NOT NULL)
