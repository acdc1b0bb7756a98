-- Mean curated order value by buyer membership flag.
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
, ov AS (SELECT order_id, sum(quantity * final_unit_price) AS order_value, min(user_id) AS user_id FROM cl GROUP BY order_id)
SELECT cu.plus, avg(order_value) AS average_order_value FROM ov JOIN cu ON ov.user_id = cu.user_id GROUP BY cu.plus
