-- First whole raw row per (order_id, sku_id) by row_seq.
SELECT order_id, user_id, sku_id, order_time, quantity, final_unit_price, promise, row_seq
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, sku_id ORDER BY row_seq) AS rn FROM order_lines)
WHERE rn = 1
