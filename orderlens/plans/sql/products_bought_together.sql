WITH b AS (SELECT DISTINCT order_id, sku_id FROM order_lines),
held AS (SELECT sku_id, count(*) AS n FROM b GROUP BY sku_id),
pairs AS (SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, count(*) AS orders
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku_id < y.sku_id GROUP BY ALL)
SELECT sku_a, sku_b, orders, a.n AS orders_a, h.n AS orders_b, orders / a.n AS confidence_a, orders / h.n AS confidence_b,
       orders * (SELECT count(DISTINCT order_id) FROM b) / (a.n * h.n) AS lift
FROM pairs JOIN held a ON a.sku_id = sku_a JOIN held h ON h.sku_id = sku_b
