WITH records AS (
    SELECT district, max(temp) AS high, min(temp) AS low
    FROM merged_observations
    WHERE timestamp IS NOT NULL AND temp BETWEEN -90 AND 60
    GROUP BY district
)
SELECT DISTINCT district, timestamp, temp, if(temp > high, 'high', 'low') AS kind,
    if(temp > high, high, low) AS record_temp
FROM raw_observations JOIN records USING (district)
WHERE timestamp IS NOT NULL AND temp BETWEEN -90 AND 60 AND temp NOT BETWEEN low AND high
