WITH lines AS (
    SELECT order_id, sku_id, arg_min(user_id, row_seq) FILTER (user_id IS NOT NULL) AS user_id,
           arg_min(order_time, row_seq) FILTER (order_time IS NOT NULL) AS order_time
    FROM order_lines GROUP BY order_id, sku_id),
numbered AS (SELECT row_number() OVER () AS click, user_id, sku_id, request_time FROM click_log WHERE user_id <> '-'),
events AS (
    SELECT min({'at': l.order_time, 'order_id': l.order_id}).order_id AS order_id, 1 AS kind, 'click' AS event, c.sku_id AS item_id,
           c.request_time AS event_time
    FROM numbered c JOIN lines l ON c.user_id = l.user_id AND c.sku_id = l.sku_id AND l.order_time >= c.request_time
    GROUP BY click, c.sku_id, c.request_time
    UNION ALL SELECT order_id, 2, 'order', NULL, min(order_time) FROM lines GROUP BY order_id
    UNION ALL SELECT DISTINCT order_id, 3, 'ship_out', package_id, ship_out_time FROM deliveries SEMI JOIN lines USING (order_id)
    UNION ALL SELECT DISTINCT order_id, 4, 'arrival', package_id, arr_time FROM deliveries SEMI JOIN lines USING (order_id))
SELECT order_id, row_number() OVER w AS position, event, item_id, event_time, epoch_us(event_time) // 1000000 AS epoch_seconds,
       epoch_us(event_time) / 86400e6 + 2440587.5 AS julian_day,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 3.6e9 AS hours_since_previous
FROM events WHERE event_time IS NOT NULL
WINDOW w AS (PARTITION BY order_id ORDER BY event_time, kind, item_id)
