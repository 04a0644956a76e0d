-- uses: responses
WITH taken AS (
    SELECT feed, response_id, doc, count(*) OVER (PARTITION BY feed) AS total
    FROM responses
    WHERE status = 200 AND doc IS NOT NULL
)
SELECT feed, replace(regexp_replace(fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_type,
    count(DISTINCT response_id) AS responses, count(DISTINCT response_id) / any_value(total) AS share
FROM taken, LATERAL json_tree(doc)
WHERE fullkey <> '$'
GROUP BY 1, 2, 3
