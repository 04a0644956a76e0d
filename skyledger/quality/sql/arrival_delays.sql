-- uses: decoded_messages
SELECT sent_date, (sent_date - (timestamp AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE)::INT AS days_late,
    count(*) AS messages, count(DISTINCT district) AS districts,
    floor(max(epoch_us(origin.sent) - epoch_us(timestamp)) / 1e6)::BIGINT AS max_delay_seconds
FROM (SELECT *, (origin.sent AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE AS sent_date FROM landed)
GROUP BY ALL
