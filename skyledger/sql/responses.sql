responses AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body::JSON, NULL) END AS doc
    FROM (
        SELECT 'current' AS feed, * FROM current_responses
        UNION ALL
        SELECT 'history', * FROM history_responses
    )
)
