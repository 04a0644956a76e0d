-- uses: readings
slot_values AS (
    SELECT district, slot_number, slot, avg(temp) AS temp
    FROM readings
    WHERE temp BETWEEN -90 AND 60
    GROUP BY ALL
)
