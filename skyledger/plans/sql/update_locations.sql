-- uses: list_entries, places
WITH winners AS (
    FROM list_entries
    WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY name ORDER BY received_at DESC, list_id DESC, position DESC
    ) = 1
)
SELECT name, coalesce(winners.lat, places.lat) AS lat, coalesce(winners.lon, places.lon) AS lon, list_id,
    CASE
        WHEN places.lat IS NULL THEN 'added'
        WHEN winners.lat <> places.lat OR winners.lon <> places.lon THEN 'moved'
        ELSE 'unchanged'
    END AS outcome
FROM places FULL JOIN winners USING (name)
