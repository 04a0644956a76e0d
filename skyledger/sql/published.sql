-- uses: response_records
published AS (
    SELECT * REPLACE (
        ISO_TEXT(timestamp, 'Asia/Ho_Chi_Minh') AS timestamp,
        ISO_TEXT(sunrise, 'Asia/Ho_Chi_Minh') AS sunrise,
        ISO_TEXT(sunset, 'Asia/Ho_Chi_Minh') AS sunset
    )
    FROM (
        SELECT {feed: feed, id: response_id, name: name, instant: record.timestamp} AS origin, record.*
        FROM response_records
        WHERE reason IS NULL AND NOT wrapped
    )
)
