-- uses: listed
WITH days AS (
    SELECT date, district,
        count(DISTINCT hour(timestamp AT TIME ZONE 'Asia/Ho_Chi_Minh') // 3)
            FILTER (district IN (FROM listed)) AS slots
    FROM merged_observations
    WHERE timestamp IS NOT NULL AND date IS NOT NULL
    GROUP BY date, district
)
SELECT date, count(*) FILTER (slots = 8) AS complete,
    count(*) FILTER (slots BETWEEN 1 AND 7) AS incomplete,
    (SELECT count(*) FROM listed) - count(*) FILTER (slots > 0) AS silent,
    sum(slots) / (SELECT nullif(8 * count(*), 0) FROM listed) AS coverage
FROM days
GROUP BY date
