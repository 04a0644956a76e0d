-- uses: response_records
WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY requested_at ORDER BY fetched_at, response_id) AS turn,
        if(reason IS NULL, NULL, turn) AS failed_turn
    FROM response_records
    WHERE feed = 'current' AND name IN (SELECT name FROM locations)
)
SELECT requested_at, count(*) AS responses, coalesce(min(failed_turn) - 1, count(*)) AS published,
    arg_min_null(response_id, turn) FILTER (reason IS NOT NULL) AS failed_response_id,
    arg_min_null(name, turn) FILTER (reason IS NOT NULL) AS failed_name,
    arg_min_null(status, turn) FILTER (reason IS NOT NULL) AS failed_status
FROM turns
GROUP BY requested_at
