-- Lines left-joined to profiles, inner-joined to packages; share with a package id.
WITH j AS (
  SELECT d.package_id
  FROM order_lines l LEFT JOIN shoppers s ON l.user_id = s.user_id
  JOIN deliveries d ON l.order_id = d.order_id
)
SELECT CAST(count(*) AS BIGINT) AS joined_rows, CAST(count(package_id) AS BIGINT) AS covered_rows,
       100.0 * count(package_id) / count(*) AS coverage_pct
FROM j
