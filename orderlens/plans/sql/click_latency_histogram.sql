-- Raw clicks x lines x packages; both lags rounded half to even, kept in 0..24.
WITH j AS (
  SELECT (epoch_us(l.order_time) - epoch_us(c.request_time)) / 3600000000.0 AS order_lag,
         (epoch_us(d.ship_out_time) - epoch_us(c.request_time)) / 3600000000.0 AS ship_lag
  FROM click_log c
  JOIN order_lines l ON c.user_id = l.user_id AND c.sku_id = l.sku_id
  JOIN deliveries d ON l.order_id = d.order_id
), lags AS (
  SELECT 'order' AS series, CAST(round_even(order_lag, 0) AS INTEGER) AS hours FROM j WHERE order_lag IS NOT NULL
  UNION ALL
  SELECT 'ship', CAST(round_even(ship_lag, 0) AS INTEGER) FROM j WHERE ship_lag IS NOT NULL
)
SELECT series, hours, CAST(count(*) AS BIGINT) AS n FROM lags WHERE hours BETWEEN 0 AND 24 GROUP BY series, hours
