-- Raw clicks x lines x packages; order lag rounded half to even, kept in 0..24, per ISO week of the order.
WITH j AS (
  SELECT l.order_time, (epoch_us(l.order_time) - epoch_us(c.request_time)) / 3600000000.0 AS order_lag
  FROM click_log c
  JOIN order_lines l ON c.user_id = l.user_id AND c.sku_id = l.sku_id
  JOIN deliveries d ON l.order_id = d.order_id
  WHERE l.order_time IS NOT NULL AND c.request_time IS NOT NULL
)
SELECT CAST(date_trunc('week', order_time) AS DATE) AS week_start,
       CAST(isoyear(order_time) AS INTEGER) AS iso_year,
       CAST(week(order_time) AS INTEGER) AS iso_week,
       CAST(round_even(order_lag, 0) AS INTEGER) AS hours,
       CAST(count(*) AS BIGINT) AS n
FROM j
WHERE round_even(order_lag, 0) BETWEEN 0 AND 24
GROUP BY 1, 2, 3, 4
