WITH lines AS (
    SELECT order_id, sku_id, arg_min(user_id, row_seq) FILTER (user_id IS NOT NULL) AS user_id,
           arg_min(order_time, row_seq) FILTER (order_time IS NOT NULL) AS order_time
    FROM order_lines GROUP BY order_id, sku_id),
numbered AS (SELECT row_number() OVER () AS click, user_id, sku_id, request_time FROM click_log WHERE user_id <> '-'),
credited AS (
    SELECT click, c.sku_id, c.request_time, min({'at': l.order_time, 'order_id': l.order_id}).order_id AS order_id
    FROM numbered c JOIN lines l ON c.user_id = l.user_id AND c.sku_id = l.sku_id AND l.order_time >= c.request_time
    GROUP BY click, c.sku_id, c.request_time)
SELECT l.order_id, l.sku_id, l.user_id, l.order_time, COUNT(c.click) AS clicks,
       min(c.request_time) AS first_click, max(c.request_time) AS last_click
FROM lines l LEFT JOIN credited c ON l.order_id = c.order_id AND l.sku_id = c.sku_id
GROUP BY l.order_id, l.sku_id, l.user_id, l.order_time
