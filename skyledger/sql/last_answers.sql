last_answers AS (
    SELECT name, requested_at, response_id, status, fetched_at
    FROM history_responses
    QUALIFY row_number() OVER (
        PARTITION BY name, requested_at ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)
