-- uses: pooled
WITH steps AS (
    SELECT district, lag(timestamp) OVER (PARTITION BY district ORDER BY timestamp) AS gap_start,
        timestamp AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS micros
    FROM pooled
)
SELECT district, gap_start, gap_end, micros // 1000000 AS gap_seconds,
    floor(gap_seconds / 10800 + 0.5)::BIGINT - 1 AS missed_polls
FROM steps
WHERE micros > 16200e6
