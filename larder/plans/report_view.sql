-- needs: table_orders, table_customer_info, table_customer_stats, table_credit_cards
-- The report's view: published orders with customer info, statistics and cards.
SELECT o.order_id, o.customer_id, o.items, o.aperitifs, o.appetizers, o.entrees, o.desserts,
  o.total, i.name, i.phone_number, i.address, i.city, i.state, i.zip_code, i.email,
  s.total_orders, s.total_items, s.total_spent,
  c.credit_card_expires, c.credit_card_number, c.credit_card_provider,
  c.credit_card_security_code
FROM table_orders AS o
LEFT JOIN table_customer_info AS i ON i.customer_id = o.customer_id
LEFT JOIN table_customer_stats AS s ON s.customer_id = o.customer_id
LEFT JOIN table_credit_cards AS c ON c.customer_id = o.customer_id
