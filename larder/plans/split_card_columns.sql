-- needs: clean_customers
-- The card part of the cleaned customers.
SELECT customer_id, credit_card_expires, credit_card_number, credit_card_provider,
       credit_card_security_code
FROM clean_customers
