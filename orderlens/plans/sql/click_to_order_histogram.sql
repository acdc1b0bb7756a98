-- Curated clicks x curated lines x packages; order lag rounded half away from zero, 0..24.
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
SELECT CAST(round((epoch_us(l.order_time) - epoch_us(c.request_time)) / 3600000000.0) AS INTEGER) AS hours,
       CAST(count(*) AS BIGINT) AS n
FROM cc c JOIN cl l ON c.user_id = l.user_id AND c.sku_id = l.sku_id
JOIN cd d ON l.order_id = d.order_id
WHERE round((epoch_us(l.order_time) - epoch_us(c.request_time)) / 3600000000.0) BETWEEN 0 AND 24
GROUP BY 1
