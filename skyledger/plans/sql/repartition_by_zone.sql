SELECT district, timestamp, date AS old_date, wall::DATE AS date,
    ISO_TEXT(timestamp, 'America/St_Johns') AS local_text,
    timestamp - (wall - date_trunc('hour', wall)) AS hour_start
FROM (SELECT *, timestamp AT TIME ZONE 'America/St_Johns' AS wall FROM merged_observations)
