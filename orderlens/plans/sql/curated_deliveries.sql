-- Raw packages projected to order, package and ship-out time.
SELECT order_id, package_id, ship_out_time FROM deliveries
