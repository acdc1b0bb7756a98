-- Per order, the delivery row with the latest arrival, a missing arrival counting as latest; among rows tied on
-- arrival the one with the largest package id, then ship-out time (NULL below any value).
SELECT order_id, package_id, ship_out_time, arr_time FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY arr_time IS NULL DESC, arr_time DESC,
                                        package_id DESC NULLS LAST, ship_out_time DESC NULLS LAST) AS rn
  FROM deliveries) AS t
WHERE rn = 1
