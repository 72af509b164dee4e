-- needs: clean_customers, supplied_stats
-- Cleaned customers with their distinct statistics rows.
SELECT c.*, s.total_orders, s.total_items, s.total_spent
FROM clean_customers AS c LEFT JOIN supplied_stats AS s ON s.customer_id = c.customer_id
