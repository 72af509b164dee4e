-- needs: table_orders, table_credit_cards
-- Published orders with the customer's card.
SELECT o.*, c.credit_card_expires, c.credit_card_number, c.credit_card_provider,
       c.credit_card_security_code
FROM table_orders AS o LEFT JOIN table_credit_cards AS c ON c.customer_id = o.customer_id
