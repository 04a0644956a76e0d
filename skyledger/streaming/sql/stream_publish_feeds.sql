-- uses: published
SELECT origin.feed AS feed, origin.id AS response_id, district, timestamp, temp, humidity, weather_id
FROM published
