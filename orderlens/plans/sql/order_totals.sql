-- Cost, raw line count, smallest buyer id and earliest time of every order.
SELECT order_id, min(user_id) AS user_id, min(order_time) AS order_time,
       CAST(count(*) AS BIGINT) AS lines,
       coalesce(sum(quantity * final_unit_price), 0.0) AS order_cost
FROM order_lines
GROUP BY order_id
