-- uses: place_queries
WITH requests AS (
    SELECT name, unnest((SELECT list(DISTINCT requested_at) FROM current_responses)) AS requested_at,
        '/2.5/weather?' || position || '&units=metric' AS path
    FROM place_queries
),
recordings AS (
    SELECT name, requested_at,
        list({response_id: response_id, status: status, fetched_at: fetched_at}
            ORDER BY fetched_at, response_id) AS played
    FROM current_responses
    GROUP BY ALL
),
outcomes AS (
    SELECT *, if(played[1].status = 200, 1, least(coalesce(len(played), 0), 2))::INT AS answers,
        played[answers] AS used
    FROM requests LEFT JOIN recordings USING (name, requested_at)
)
SELECT name, requested_at, path, answers, used.*, used.status IS NOT DISTINCT FROM 200 AS ok
FROM outcomes
