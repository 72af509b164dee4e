-- needs: clean_customers
-- Cleaned customers whose email is NULL.
SELECT * FROM clean_customers WHERE email IS NULL
