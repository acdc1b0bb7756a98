-- Mean ship-out-to-arrival hours by buyer city level over the fan-out join.
SELECT s.city_level,
       avg((epoch_us(d.arr_time) - epoch_us(d.ship_out_time)) / 3600000000.0) AS mean_hours
FROM order_lines l LEFT JOIN shoppers s ON l.user_id = s.user_id
JOIN deliveries d ON l.order_id = d.order_id
WHERE s.city_level IS NOT NULL
GROUP BY s.city_level
