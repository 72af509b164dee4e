-- needs: join_customer_orders
-- Published orders: the order columns of every wide row.
SELECT order_id, customer_id, items, aperitifs, appetizers, entrees, desserts, total
FROM join_customer_orders
