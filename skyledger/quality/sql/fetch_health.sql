-- uses: responses
SELECT feed, (fetched_at AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE AS date, count(*) AS calls,
    count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status IS NULL) AS unanswered,
    count(*) FILTER (status NOT IN (200, 429)) AS other_failures,
    count(DISTINCT (name, requested_at)) AS requests,
    requests - count(DISTINCT (name, requested_at)) FILTER (status = 200) AS failed_requests
FROM responses
GROUP BY feed, date
