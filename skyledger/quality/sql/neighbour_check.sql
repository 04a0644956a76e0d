-- uses: place_pairs, slot_values
SELECT name, own.slot, own.temp, count(*) AS neighbours, median(other.temp) AS neighbour_median
FROM place_pairs
JOIN slot_values AS own ON own.district = name
JOIN slot_values AS other ON other.district = neighbour AND other.slot = own.slot
WHERE distance_m <= 10000
GROUP BY ALL
HAVING neighbours >= 3 AND abs(own.temp - neighbour_median) > 4
