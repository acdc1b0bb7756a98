-- Per day of the month of the order over the delivery sample: rows, means, and the day's fixed-effects intercept.
WITH heads AS (
  SELECT order_id, order_time FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_time ORDER BY row_seq) AS rn
    FROM order_lines WHERE promise = '1') WHERE rn = 1
), j AS (
  SELECT h.order_time, (epoch_us(d.arr_time) - epoch_us(h.order_time)) / 3600000000.0 AS delivery_time
  FROM heads h JOIN deliveries d ON h.order_id = d.order_id
), s AS (
  SELECT CAST(dayofmonth(order_time) AS INTEGER) AS day_of_month, delivery_time,
         hour(order_time) + minute(order_time) / 60.0 AS order_time_of_day
  FROM j WHERE delivery_time > 0 AND delivery_time <= 72
), g AS (
  SELECT day_of_month, count(*) AS n, avg(delivery_time) AS ym, avg(order_time_of_day) AS xm,
         regr_sxy(delivery_time, order_time_of_day) AS sxy, regr_sxx(delivery_time, order_time_of_day) AS sxx
  FROM s GROUP BY day_of_month
), b AS (
  SELECT sum(sxy) / sum(sxx) AS slope FROM g
)
SELECT day_of_month, CAST(n AS BIGINT) AS n, ym AS mean_delivery_time, xm AS mean_order_time_of_day,
       ym - (SELECT slope FROM b) * xm AS fixed_effect
FROM g
