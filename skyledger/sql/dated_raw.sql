dated_raw AS (
    SELECT *, (timestamp AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE AS date FROM raw_observations
)
