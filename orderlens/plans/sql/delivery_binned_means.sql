-- Mean delivery hours and mean fitted value per quarter-hour bin of order time.
WITH heads AS (
  SELECT order_id, order_time FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_time ORDER BY row_seq) AS rn
    FROM order_lines WHERE promise = '1') WHERE rn = 1
), j AS (
  SELECT h.order_id, d.package_id, h.order_time,
         (epoch_us(d.arr_time) - epoch_us(h.order_time)) / 3600000000.0 AS delivery_time
  FROM heads h JOIN deliveries d ON h.order_id = d.order_id
)
, s AS (SELECT order_id, package_id, order_time, delivery_time,
       hour(order_time) + minute(order_time) / 60.0 AS order_time_of_day
FROM j WHERE delivery_time > 0 AND delivery_time <= 72)
, c AS (
  SELECT order_time_of_day >= 11 AS side, regr_intercept(delivery_time, order_time_of_day - 11) AS a,
         regr_slope(delivery_time, order_time_of_day - 11) AS b
  FROM s GROUP BY 1
), f AS (
  SELECT s.order_time_of_day, s.delivery_time, c.a + c.b * (s.order_time_of_day - 11) AS fitted
  FROM s JOIN c ON (s.order_time_of_day >= 11) = c.side
), g AS (
  SELECT CAST(floor(order_time_of_day / 0.25) * 0.25 AS DOUBLE) AS x_bin, CAST(count(*) AS BIGINT) AS n,
         avg(delivery_time) AS mean_delivery_time, avg(fitted) AS mean_fitted
  FROM f GROUP BY 1
)
SELECT x_bin, CAST(x_bin >= 11 AS INTEGER) AS after_cutoff, n, mean_delivery_time, mean_fitted FROM g
