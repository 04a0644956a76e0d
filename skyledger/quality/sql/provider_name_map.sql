-- uses: responses
WITH favourites AS (
    SELECT name, doc ->> '$.name' AS provider_name,
        (sum(count(*)) OVER (PARTITION BY name))::BIGINT AS responses, count(*) AS agreeing
    FROM responses
    WHERE feed = 'current' AND name IS NOT NULL AND status = 200 AND json_type(doc, '$.name') = 'VARCHAR'
    GROUP BY name, provider_name
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY agreeing DESC, provider_name) = 1
)
SELECT *, provider_name <> name AS renamed, count(*) OVER (PARTITION BY provider_name) AS shared_by
FROM favourites
