-- Largest number of distinct orders of one user.
SELECT CAST(max(n) AS BIGINT) AS max_orders
FROM (SELECT user_id, count(DISTINCT order_id) AS n FROM order_lines WHERE user_id IS NOT NULL GROUP BY user_id)
