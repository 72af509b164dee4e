-- needs: join_orders_info, table_customer_stats
-- Published orders with customer info and statistics.
SELECT oi.*, s.total_orders, s.total_items, s.total_spent
FROM join_orders_info AS oi LEFT JOIN table_customer_stats AS s ON s.customer_id = oi.customer_id
