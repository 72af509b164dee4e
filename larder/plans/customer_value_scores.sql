-- needs: settle_orders, clean_customers
-- Scores from 1 to 5 by the share of ordering customers with a smaller value.
WITH measured AS (
  SELECT o.customer_id, max(o.first_received_at) AS last_order_at, count(*) AS orders,
    CAST(coalesce(sum(o.total), 0) AS DECIMAL(28, 2)) AS spend
  FROM settle_orders AS o JOIN clean_customers AS c USING (customer_id)
  GROUP BY o.customer_id)
SELECT customer_id, last_order_at, orders, spend,
  1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS orders_score,
  1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS spend_score
FROM measured
