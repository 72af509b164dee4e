-- needs: clean_customers
-- Dated statistics against the orders received before each date.
WITH order_rows AS (
  SELECT order_id, customer_id, items, aperitifs, appetizers, entrees, desserts, total,
    min(received_at) AS appeared_at
  FROM meal_orders GROUP BY ALL),
supplied AS (
  SELECT customer_id, snapshot_at, count(*) AS supplied_rows, max(total_orders) AS s_orders,
    max(total_items) AS s_items, max(total_spent) AS s_spent
  FROM (SELECT DISTINCT * FROM stats_snapshots) GROUP BY ALL),
computed AS (
  SELECT s.customer_id, s.snapshot_at,
    count(DISTINCT o.order_id) FILTER (WHERE o.appeared_at < s.snapshot_at) AS total_orders,
    coalesce(sum(o.items) FILTER (WHERE o.appeared_at < s.snapshot_at), 0) AS total_items,
    coalesce(sum(o.total) FILTER (WHERE o.appeared_at < s.snapshot_at), 0) AS total_spent,
    count(DISTINCT o.order_id) AS all_orders
  FROM supplied AS s LEFT JOIN order_rows AS o USING (customer_id) GROUP BY ALL)
SELECT s.customer_id, s.snapshot_at, s.supplied_rows,
  CASE WHEN c.customer_id IS NOT NULL THEN p.total_orders END AS total_orders,
  CASE WHEN c.customer_id IS NOT NULL THEN CAST(p.total_items AS BIGINT) END AS total_items,
  CASE WHEN c.customer_id IS NOT NULL THEN CAST(p.total_spent AS DECIMAL(28, 2)) END AS total_spent,
  CASE WHEN c.customer_id IS NOT NULL THEN p.all_orders - p.total_orders END AS later_orders,
  CASE WHEN c.customer_id IS NULL THEN 'unknown_customer' WHEN s.supplied_rows > 1 THEN 'conflict'
       WHEN s.s_orders = p.total_orders AND s.s_items = p.total_items AND s.s_spent = p.total_spent
         THEN 'match' ELSE 'mismatch' END AS status
FROM supplied AS s JOIN computed AS p USING (customer_id, snapshot_at)
LEFT JOIN clean_customers AS c USING (customer_id)
