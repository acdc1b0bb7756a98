-- Packages of fast-promise orders with delivery hours in (0, 72].
WITH heads AS (
  SELECT order_id, order_time FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_time ORDER BY row_seq) AS rn
    FROM order_lines WHERE promise = '1') WHERE rn = 1
), j AS (
  SELECT h.order_id, d.package_id, h.order_time,
         (epoch_us(d.arr_time) - epoch_us(h.order_time)) / 3600000000.0 AS delivery_time
  FROM heads h JOIN deliveries d ON h.order_id = d.order_id
)
SELECT order_id, package_id, order_time, delivery_time,
       hour(order_time) + minute(order_time) / 60.0 AS order_time_of_day
FROM j WHERE delivery_time > 0 AND delivery_time <= 72
