-- needs: dedup_rows, clean_customers
-- Distinct orders naming no cleaned customer.
SELECT o.* FROM dedup_rows AS o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM clean_customers AS c WHERE c.customer_id = o.customer_id)
