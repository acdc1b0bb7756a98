-- Mean rows per order of lines x profiles x packages (inner join to packages).
SELECT avg(n) AS mean_packages
FROM (
  SELECT l.order_id, count(*) AS n
  FROM order_lines l LEFT JOIN shoppers s ON l.user_id = s.user_id
  JOIN deliveries d ON l.order_id = d.order_id
  GROUP BY l.order_id
)
