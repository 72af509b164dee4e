-- needs: join_customer_stats, dedup_rows
-- The wide relation: customers and statistics with their distinct orders.
SELECT cs.*, o.order_id, o.items, o.aperitifs, o.appetizers, o.entrees, o.desserts, o.total
FROM join_customer_stats AS cs LEFT JOIN dedup_rows AS o ON o.customer_id = cs.customer_id
