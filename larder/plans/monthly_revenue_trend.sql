-- needs: settle_orders, clean_customers
-- Orders and revenue per month, over all and per state, with the change against the month before.
WITH dated AS (
  SELECT CAST(date_trunc('month', first_received_at) AS DATE) AS month, customer_id, total
  FROM settle_orders),
levels AS (
  SELECT month, 'all' AS level, '' AS state, total FROM dated
  UNION ALL
  SELECT d.month, 'state', c.state, d.total
  FROM dated AS d JOIN clean_customers AS c USING (customer_id) WHERE c.state IS NOT NULL),
totals AS (
  SELECT month, level, state, count(*) AS orders,
    CAST(coalesce(sum(total), 0) AS DECIMAL(28, 2)) AS revenue
  FROM levels GROUP BY month, level, state)
SELECT t.*, p.revenue AS previous_revenue,
  CASE WHEN p.revenue > 0 THEN CAST(t.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS change
FROM totals AS t LEFT JOIN totals AS p
  ON p.level = t.level AND p.state = t.state AND p.month = t.month - INTERVAL 1 MONTH
