-- needs: clean_customers
-- Cleaned customers whose credit_card_number is NULL.
SELECT * FROM clean_customers WHERE credit_card_number IS NULL
