SELECT district, timestamp, temp, humidity, dew_point,
    round_even(237.7 * gamma / (17.27 - gamma), 2) AS computed,
    abs(dew_point::DOUBLE - computed) > 2 AS suspect
FROM (
    SELECT *, CASE WHEN humidity > 0 AND temp BETWEEN -90 AND 60
        THEN 17.27 * temp::DOUBLE / (237.7 + temp::DOUBLE) + ln(humidity / 100) END AS gamma
    FROM merged_observations
)
