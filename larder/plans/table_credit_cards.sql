-- needs: join_customer_orders
-- Published cards: distinct card rows of the wide relation.
SELECT DISTINCT customer_id, credit_card_expires, credit_card_number, credit_card_provider,
       credit_card_security_code
FROM join_customer_orders
