-- needs: clean_customers
-- Cleaned customers whose address is NULL.
SELECT * FROM clean_customers WHERE address IS NULL
