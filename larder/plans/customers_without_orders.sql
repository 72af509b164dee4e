-- needs: dedup_rows, clean_customers
-- Cleaned customers without any distinct order.
SELECT customer_id, name, state FROM clean_customers AS c
WHERE NOT EXISTS (SELECT 1 FROM dedup_rows AS o WHERE o.customer_id = c.customer_id)
