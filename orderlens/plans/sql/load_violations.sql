-- Violations of every declared rule over the curated tables as built.
WITH cl AS (
  SELECT order_id, sku_id,
         arg_min(user_id, row_seq) FILTER (WHERE user_id IS NOT NULL) AS user_id,
         arg_min(order_time, row_seq) FILTER (WHERE order_time IS NOT NULL) AS order_time,
         arg_min(quantity, row_seq) FILTER (WHERE quantity IS NOT NULL) AS quantity,
         arg_min(final_unit_price, row_seq) FILTER (WHERE final_unit_price IS NOT NULL) AS final_unit_price
  FROM order_lines GROUP BY order_id, sku_id
), cd AS (
  SELECT order_id, package_id, ship_out_time FROM deliveries
), cc AS (
  SELECT user_id, sku_id, request_time FROM click_log WHERE user_id IS DISTINCT FROM '-'
), cu AS (
  SELECT user_id, arg_min(plus, row_seq) FILTER (WHERE plus IS NOT NULL) AS plus FROM shoppers GROUP BY user_id
)
SELECT 'order_lines' AS table_name, 'not_null' AS rule, 'order_id' AS column_name,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations, true AS blocking FROM cl
UNION ALL SELECT 'order_lines', 'not_null', 'sku_id', count(*) FILTER (WHERE sku_id IS NULL), true FROM cl
UNION ALL SELECT 'order_lines', 'not_null', 'user_id', count(*) FILTER (WHERE user_id IS NULL), true FROM cl
UNION ALL SELECT 'order_lines', 'not_null', 'order_time', count(*) FILTER (WHERE order_time IS NULL), true FROM cl
UNION ALL SELECT 'order_lines', 'not_null', 'quantity', count(*) FILTER (WHERE quantity IS NULL), true FROM cl
UNION ALL SELECT 'order_lines', 'not_null', 'final_unit_price', count(*) FILTER (WHERE final_unit_price IS NULL), true FROM cl
UNION ALL SELECT 'order_lines', 'length_10', 'order_id', count(*) FILTER (WHERE length(order_id) <> 10), true FROM cl
UNION ALL SELECT 'order_lines', 'length_10', 'sku_id', count(*) FILTER (WHERE length(sku_id) <> 10), true FROM cl
UNION ALL SELECT 'order_lines', 'length_10', 'user_id', count(*) FILTER (WHERE length(user_id) <> 10), true FROM cl
UNION ALL SELECT 'order_lines', 'primary_key', 'order_id,sku_id',
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, sku_id FROM cl)), true FROM cl
UNION ALL SELECT 'deliveries', 'not_null', 'order_id', count(*) FILTER (WHERE order_id IS NULL), true FROM cd
UNION ALL SELECT 'deliveries', 'not_null', 'package_id', count(*) FILTER (WHERE package_id IS NULL), true FROM cd
UNION ALL SELECT 'deliveries', 'not_null', 'ship_out_time', count(*) FILTER (WHERE ship_out_time IS NULL), true FROM cd
UNION ALL SELECT 'deliveries', 'length_10', 'order_id', count(*) FILTER (WHERE length(order_id) <> 10), true FROM cd
UNION ALL SELECT 'deliveries', 'length_10', 'package_id', count(*) FILTER (WHERE length(package_id) <> 10), true FROM cd
UNION ALL SELECT 'deliveries', 'primary_key', 'order_id,package_id',
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, package_id FROM cd)), true FROM cd
UNION ALL SELECT 'deliveries', 'foreign_key', 'order_id',
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cl WHERE order_id IS NOT NULL)),
       false FROM cd
UNION ALL SELECT 'clicks', 'not_null', 'user_id', count(*) FILTER (WHERE user_id IS NULL), true FROM cc
UNION ALL SELECT 'clicks', 'not_null', 'sku_id', count(*) FILTER (WHERE sku_id IS NULL), true FROM cc
UNION ALL SELECT 'clicks', 'not_null', 'request_time', count(*) FILTER (WHERE request_time IS NULL), true FROM cc
UNION ALL SELECT 'clicks', 'length_10', 'user_id', count(*) FILTER (WHERE length(user_id) <> 10), true FROM cc
UNION ALL SELECT 'clicks', 'length_10', 'sku_id', count(*) FILTER (WHERE length(sku_id) <> 10), true FROM cc
UNION ALL SELECT 'clicks', 'foreign_key', 'user_id',
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM cl WHERE user_id IS NOT NULL)),
       false FROM cc
UNION ALL SELECT 'clicks', 'foreign_key', 'sku_id',
       count(*) FILTER (WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM cl WHERE sku_id IS NOT NULL)),
       false FROM cc
UNION ALL SELECT 'users', 'not_null', 'user_id', count(*) FILTER (WHERE user_id IS NULL), true FROM cu
UNION ALL SELECT 'users', 'not_null', 'plus', count(*) FILTER (WHERE plus IS NULL), true FROM cu
UNION ALL SELECT 'users', 'length_10', 'user_id', count(*) FILTER (WHERE length(user_id) <> 10), true FROM cu
UNION ALL SELECT 'users', 'domain', 'plus', count(*) FILTER (WHERE plus IS NOT NULL AND plus NOT IN (0, 1)), true FROM cu
UNION ALL SELECT 'users', 'primary_key', 'user_id',
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id FROM cu)), true FROM cu
