-- Per non-NULL promise type: distinct orders, package rows with a known delivery time, their mean hours from
-- order to arrival, and the share of those in (0, 72].
WITH heads AS (
  SELECT DISTINCT order_id, order_time, promise FROM order_lines WHERE promise IS NOT NULL
), j AS (
  SELECT h.order_id, h.promise, (epoch_us(d.arr_time) - epoch_us(h.order_time)) / 3600000000.0 AS h
  FROM heads h JOIN deliveries d ON h.order_id = d.order_id
)
SELECT promise, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(h) AS BIGINT) AS package_rows,
       avg(h) AS mean_delivery_time,
       CASE WHEN count(h) > 0 THEN count(*) FILTER (WHERE h > 0 AND h <= 72) / count(h) END AS share_within_window
FROM j GROUP BY promise
