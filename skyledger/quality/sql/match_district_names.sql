-- uses: listed
WITH spellings AS (SELECT district, count(*) AS readings FROM merged_observations GROUP BY district),
folds AS (
    SELECT name, trim(regexp_replace(replace(lower(strip_accents(name)), 'đ', 'd'), '[\s\pZ]+', ' ', 'g'))
        AS folded
    FROM (FROM listed UNION SELECT district FROM spellings)
),
matches AS (
    SELECT district, readings, count(known.name) AS candidates, min(known.name) AS candidate,
        bool_or(known.name = district) AS exact
    FROM spellings
    JOIN folds ON folds.name = district
    LEFT JOIN (FROM folds SEMI JOIN listed USING (name)) AS known USING (folded)
    GROUP BY ALL
)
SELECT district, readings, candidates,
    CASE WHEN exact THEN 'exact' WHEN candidates = 1 THEN 'folded' WHEN candidates > 1 THEN 'ambiguous'
        ELSE 'none' END AS kind,
    CASE WHEN exact THEN district WHEN candidates = 1 THEN candidate END AS name
FROM matches
