-- uses: slot_values
WITH errors AS (
    SELECT now.district, unnest(['last_poll', 'yesterday', 'three_day_mean']) AS method,
        unnest([poll.temp, one.temp, (one.temp + two.temp + three.temp) / 3]) - now.temp AS miss
    FROM slot_values AS now
    JOIN slot_values AS poll ON poll.district = now.district AND poll.slot_number = now.slot_number - 1
    JOIN slot_values AS one ON one.district = now.district AND one.slot_number = now.slot_number - 8
    JOIN slot_values AS two ON two.district = now.district AND two.slot_number = now.slot_number - 16
    JOIN slot_values AS three ON three.district = now.district AND three.slot_number = now.slot_number - 24
)
SELECT district, method, count(*) AS scored, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors
GROUP BY ALL
