-- Packages whose order has no line.
SELECT * FROM deliveries d WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = d.order_id)
