-- Mean distinct packages per order among orders with both lines and packages.
SELECT avg(n) AS mean_packages
FROM (
  SELECT order_id, count(DISTINCT package_id) AS n
  FROM deliveries
  WHERE order_id IN (SELECT order_id FROM order_lines)
  GROUP BY order_id
)
