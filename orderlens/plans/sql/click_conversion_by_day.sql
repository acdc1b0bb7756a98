-- Signed-in clicks per day and those followed within 24 h by an order line of the same user and SKU.
WITH c AS (
  SELECT * FROM click_log
  WHERE user_id IS NOT NULL AND user_id <> '-' AND sku_id IS NOT NULL AND request_time IS NOT NULL
), m AS (
  SELECT CAST(request_time AS DATE) AS date,
         EXISTS (SELECT 1 FROM order_lines l
                 WHERE l.user_id = c.user_id AND l.sku_id = c.sku_id
                   AND epoch_us(l.order_time) - epoch_us(c.request_time) BETWEEN 0 AND 86400000000) AS hit
  FROM c
)
SELECT date, CAST(count(*) AS BIGINT) AS clicks, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS converted,
       count(*) FILTER (WHERE hit) / count(*) AS conversion_rate
FROM m GROUP BY date
