-- Every raw line of the order with the largest total cost, smallest id on ties.
WITH costs AS (
  SELECT order_id, coalesce(sum(quantity * final_unit_price), 0.0) AS order_cost
  FROM order_lines GROUP BY order_id
), top AS (
  SELECT order_id, order_cost FROM costs ORDER BY order_cost DESC, order_id ASC LIMIT 1
)
SELECT l.order_id, l.user_id, l.sku_id, l.order_time, l.quantity, l.final_unit_price, l.promise, l.row_seq,
       t.order_cost
FROM order_lines l JOIN top t ON l.order_id = t.order_id
