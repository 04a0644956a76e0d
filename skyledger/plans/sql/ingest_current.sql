-- uses: published
SELECT * EXCLUDE (origin)
FROM published
WHERE origin.feed = 'current' AND origin.name IN (SELECT name FROM locations)
