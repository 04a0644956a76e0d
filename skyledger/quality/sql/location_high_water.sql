-- uses: listed, pooled
SELECT name, count(timestamp) AS readings, min(timestamp) AS oldest, max(timestamp) AS newest,
    CASE
        WHEN count(timestamp) = 0 THEN 'cold'
        WHEN max(timestamp) < (SELECT max(timestamp) FROM pooled) - INTERVAL 6 HOUR THEN 'stale'
        ELSE 'fresh'
    END AS state
FROM listed LEFT JOIN pooled ON district = name
GROUP BY name
