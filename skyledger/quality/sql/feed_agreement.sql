-- uses: responses
WITH taken AS (
    SELECT feed, name, response_id, fetched_at,
        try_cast(if(feed = 'current', doc -> '$.main.temp', doc -> '$.temp')::VARCHAR AS DOUBLE) AS temp,
        CASE WHEN feed = 'current' THEN epoch_us(fetched_at)
            WHEN regexp_full_match(doc -> '$.dt', '\d{1,10}') THEN (doc ->> '$.dt')::BIGINT * 1000000
        END AS micros
    FROM responses
    WHERE name IS NOT NULL AND status = 200 AND temp BETWEEN -90 AND 60
),
paired AS (
    SELECT poll.name, poll.temp, past.temp AS past_temp
    FROM taken AS poll
    LEFT JOIN taken AS past
        ON past.feed = 'history' AND past.name = poll.name AND abs(past.micros - poll.micros) <= 5400e6
    WHERE poll.feed = 'current'
    QUALIFY row_number() OVER (
        PARTITION BY poll.response_id
        ORDER BY abs(past.micros - poll.micros), past.micros, past.fetched_at DESC, past.response_id DESC
    ) = 1
)
SELECT name, count(*) AS polls, count(past_temp) AS pairs,
    avg(temp) FILTER (past_temp IS NOT NULL) AS current_mean, avg(past_temp) AS history_mean,
    avg(abs(temp - past_temp)) AS mean_abs_diff
FROM paired
GROUP BY name
