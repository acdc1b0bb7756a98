WITH lines AS (
    SELECT order_id, sku_id, arg_min(user_id, row_seq) FILTER (user_id IS NOT NULL) AS user_id,
           arg_min(order_time, row_seq) FILTER (order_time IS NOT NULL) AS order_time,
           arg_min(quantity, row_seq) FILTER (quantity IS NOT NULL) AS quantity,
           arg_min(final_unit_price, row_seq) FILTER (final_unit_price IS NOT NULL) AS price
    FROM order_lines GROUP BY order_id, sku_id),
profiles AS (
    SELECT user_id, arg_min(plus, row_seq) FILTER (plus IS NOT NULL) AS plus,
           arg_min(user_level, row_seq) FILTER (user_level IS NOT NULL) AS user_level,
           arg_min(city_level, row_seq) FILTER (city_level IS NOT NULL) AS city_level FROM shoppers GROUP BY user_id),
clicks AS (SELECT user_id, count(*) AS clicks FROM click_log WHERE user_id <> '-' GROUP BY user_id),
bought AS (SELECT user_id, count(DISTINCT order_id) AS orders, sum(quantity * price) AS order_value, min(order_time) AS first_order,
                  max(order_time) AS last_order FROM lines GROUP BY user_id),
placed AS (SELECT order_id, min(order_time) AS placed FROM lines GROUP BY order_id),
received AS (
    SELECT user_id, count(*) AS packages, avg(epoch_us(arr_time) - epoch_us(placed)) / 3.6e9 AS hours
    FROM (SELECT DISTINCT user_id, order_id FROM lines) JOIN (SELECT DISTINCT * FROM deliveries) USING (order_id) JOIN placed USING (order_id)
    GROUP BY user_id),
everyone AS (SELECT user_id FROM profiles UNION SELECT user_id FROM lines UNION SELECT user_id FROM clicks)
SELECT user_id, plus, user_level, city_level, coalesce(orders, 0) AS orders, coalesce(order_value, 0) AS order_value, first_order,
       last_order, coalesce(clicks, 0) AS clicks, coalesce(packages, 0) AS packages, hours AS mean_delivery_hours
FROM everyone LEFT JOIN profiles USING (user_id) LEFT JOIN bought USING (user_id) LEFT JOIN clicks USING (user_id)
     LEFT JOIN received USING (user_id)
WHERE user_id IS NOT NULL
