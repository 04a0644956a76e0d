-- uses: dated_raw
WITH raw_keys AS (
    SELECT date, district, timestamp, count(*) AS raw FROM dated_raw WHERE timestamp IS NOT NULL GROUP BY ALL
),
stored_keys AS (
    SELECT date, district, timestamp, count(*) AS stored
    FROM merged_observations
    WHERE timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT date, sum(raw)::BIGINT AS raw_rows, coalesce(sum(stored), 0)::BIGINT AS stored_rows,
    count(*) - count(stored) AS new_keys, count(raw + stored) AS shared_keys,
    count(*) - count(raw) AS stored_only_keys
FROM raw_keys FULL JOIN stored_keys USING (date, district, timestamp)
GROUP BY date
HAVING count(raw) > 0
