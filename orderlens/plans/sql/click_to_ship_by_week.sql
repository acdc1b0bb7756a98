-- Raw clicks x lines x packages; ship lag rounded half to even, kept in 0..24, per ISO week of the ship-out.
WITH j AS (
  SELECT d.ship_out_time, (epoch_us(d.ship_out_time) - epoch_us(c.request_time)) / 3600000000.0 AS ship_lag
  FROM click_log c
  JOIN order_lines l ON c.user_id = l.user_id AND c.sku_id = l.sku_id
  JOIN deliveries d ON l.order_id = d.order_id
  WHERE d.ship_out_time IS NOT NULL AND c.request_time IS NOT NULL
)
SELECT CAST(date_trunc('week', ship_out_time) AS DATE) AS week_start,
       CAST(isoyear(ship_out_time) AS INTEGER) AS iso_year,
       CAST(week(ship_out_time) AS INTEGER) AS iso_week,
       CAST(round_even(ship_lag, 0) AS INTEGER) AS hours,
       CAST(count(*) AS BIGINT) AS n
FROM j
WHERE round_even(ship_lag, 0) BETWEEN 0 AND 24
GROUP BY 1, 2, 3, 4
