-- needs: clean_customers
-- Cleaned customers whose phone_number is NULL.
SELECT * FROM clean_customers WHERE phone_number IS NULL
