SELECT failure.response_id, failure.name, failure.requested_at, failure.status,
    retry.response_id AS recovery_id, retry.fetched_at AS recovered_at
FROM current_responses AS failure
LEFT JOIN current_responses AS retry
    ON retry.status = 200 AND retry.name = failure.name AND retry.requested_at = failure.requested_at
    AND epoch_us(retry.fetched_at) - epoch_us(failure.fetched_at) BETWEEN 1 AND 600e6
WHERE failure.status IS DISTINCT FROM 200
QUALIFY row_number() OVER (
    PARTITION BY failure.response_id ORDER BY retry.fetched_at, retry.response_id
) = 1
