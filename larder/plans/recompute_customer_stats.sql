-- needs: dedup_rows, clean_customers
-- Order count, item count and spend per customer, recomputed from the distinct orders.
SELECT o.customer_id, CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
  CAST(coalesce(sum(o.items), 0) AS BIGINT) AS total_items,
  CAST(coalesce(sum(o.total), 0) AS DECIMAL(28, 2)) AS total_spent
FROM dedup_rows AS o
WHERE o.customer_id IN (SELECT customer_id FROM clean_customers)
GROUP BY o.customer_id
