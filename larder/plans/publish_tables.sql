-- needs: table_orders, table_credit_cards, table_customer_info, table_customer_stats
-- Row counts of the four published tables.
SELECT 'orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM table_orders
UNION ALL SELECT 'credit_cards', CAST(count(*) AS BIGINT) FROM table_credit_cards
UNION ALL SELECT 'customer_info', CAST(count(*) AS BIGINT) FROM table_customer_info
UNION ALL SELECT 'customer_stats', CAST(count(*) AS BIGINT) FROM table_customer_stats
