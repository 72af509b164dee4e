-- needs: report_view, semi_join_top_customers
-- Each top customer's distinct order count attached to its view rows.
WITH counts AS (
  SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS unique_orders_count
  FROM semi_join_top_customers GROUP BY customer_id)
SELECT v.customer_id, c.unique_orders_count, v.name, v.email, v.phone_number, v.order_id
FROM report_view AS v JOIN counts AS c ON c.customer_id = v.customer_id
