-- needs: settle_orders, clean_customers
-- Customers by the month they started in, and how many of them order in each later month.
WITH dated AS (
  SELECT o.customer_id, o.total, CAST(date_trunc('month', o.first_received_at) AS DATE) AS month
  FROM settle_orders AS o JOIN clean_customers AS c USING (customer_id)),
starts AS (SELECT customer_id, min(month) AS starting_month FROM dated GROUP BY customer_id),
sizes AS (SELECT starting_month, count(*) AS customers FROM starts GROUP BY starting_month)
SELECT starting_month, month, customers, count(DISTINCT customer_id) AS active,
  count(DISTINCT customer_id) / customers AS retention, count(*) AS orders,
  CAST(coalesce(sum(total), 0) AS DECIMAL(28, 2)) AS revenue
FROM dated JOIN starts USING (customer_id) JOIN sizes USING (starting_month)
GROUP BY starting_month, month, customers
