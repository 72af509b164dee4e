-- needs: clean_customers, apply_info_changes, table_orders, table_credit_cards, table_customer_stats
-- Customers without a row in customer info after all changes, and what the published tables hold of them.
SELECT c.customer_id,
  (SELECT count(o.order_id) FROM table_orders AS o WHERE o.customer_id = c.customer_id) AS orders,
  (SELECT count(*) FROM table_credit_cards AS k WHERE k.customer_id = c.customer_id) AS cards,
  (SELECT count(*) FROM table_customer_stats AS s WHERE s.customer_id = c.customer_id) AS "statistics"
FROM clean_customers AS c
WHERE NOT EXISTS (SELECT 1 FROM apply_info_changes AS i WHERE i.customer_id = c.customer_id)
