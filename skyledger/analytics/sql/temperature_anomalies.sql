-- uses: slot_values
SELECT now.district, now.slot, now.temp, count(*)::INT AS baseline_days, avg(past.temp) AS baseline_mean,
    stddev_samp(past.temp) AS baseline_sd, (now.temp - baseline_mean) / baseline_sd AS z
FROM (SELECT *, slot_number - unnest(generate_series(8, 112, 8)) AS earlier FROM slot_values) AS now
JOIN slot_values AS past ON past.district = now.district AND past.slot_number = now.earlier
GROUP BY now.district, now.slot, now.temp
HAVING baseline_days >= 7 AND baseline_sd > 0.1 AND abs(z) > 3
