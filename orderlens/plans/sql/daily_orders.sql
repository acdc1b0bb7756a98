-- Daily order series: per date of each order's earliest time, orders, lines, buyers and cost.
WITH t AS (
  SELECT order_id, min(user_id) AS user_id, min(order_time) AS order_time, count(*) AS lines,
         coalesce(sum(quantity * final_unit_price), 0.0) AS order_cost
  FROM order_lines GROUP BY order_id
)
SELECT CAST(order_time AS DATE) AS date, CAST(count(*) AS BIGINT) AS orders, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(count(DISTINCT user_id) AS BIGINT) AS buyers, sum(order_cost) AS order_cost
FROM t WHERE order_time IS NOT NULL GROUP BY 1
