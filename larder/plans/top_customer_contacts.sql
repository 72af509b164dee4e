-- needs: dedup_by_key, top_customers
-- Contacts of the top customers in rank order.
SELECT t.rank, d.customer_id, d.name, d.email, d.phone_number, d.unique_orders_count
FROM dedup_by_key AS d JOIN top_customers AS t ON t.customer_id = d.customer_id
