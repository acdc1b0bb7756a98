-- The delivery sample keeping, per order, the row with the largest delivery hours (NULL counting as largest;
-- ties: largest package id, then order time) before the (0, 72] filter.
WITH heads AS (
  SELECT DISTINCT order_id, order_time FROM order_lines WHERE promise = '1'
), j AS (
  SELECT h.order_id, d.package_id, h.order_time,
         (epoch_us(d.arr_time) - epoch_us(h.order_time)) / 3600000000.0 AS delivery_time
  FROM heads h JOIN deliveries d ON h.order_id = d.order_id
), last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY delivery_time IS NULL DESC, delivery_time DESC,
                                          package_id DESC NULLS LAST, order_time DESC NULLS LAST) AS rn
    FROM j) AS t
  WHERE rn = 1
)
SELECT order_id, package_id, order_time, delivery_time,
       hour(order_time) + minute(order_time) / 60.0 AS order_time_of_day
FROM last WHERE delivery_time > 0 AND delivery_time <= 72
