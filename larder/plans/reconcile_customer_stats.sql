-- needs: supplied_stats, recompute_customer_stats, clean_customers
-- Supplied statistics against recomputed ones, one status per customer key.
WITH supplied AS (
  SELECT customer_id, count(*) AS supplied_rows, max(total_orders) AS s_orders,
         max(total_items) AS s_items, max(total_spent) AS s_spent
  FROM supplied_stats WHERE customer_id IS NOT NULL GROUP BY customer_id),
keys AS (
  SELECT customer_id FROM clean_customers UNION SELECT customer_id FROM supplied),
joined AS (
  SELECT k.customer_id, c.customer_id IS NOT NULL AS is_customer,
    coalesce(s.supplied_rows, 0) AS supplied_rows, s.s_orders, s.s_items, s.s_spent,
    CASE WHEN c.customer_id IS NOT NULL THEN coalesce(r.total_orders, 0) END AS total_orders,
    CASE WHEN c.customer_id IS NOT NULL THEN coalesce(r.total_items, 0) END AS total_items,
    CASE WHEN c.customer_id IS NOT NULL
         THEN coalesce(r.total_spent, CAST(0 AS DECIMAL(28, 2))) END AS total_spent
  FROM keys AS k
  LEFT JOIN clean_customers AS c ON c.customer_id = k.customer_id
  LEFT JOIN supplied AS s ON s.customer_id = k.customer_id
  LEFT JOIN recompute_customer_stats AS r ON r.customer_id = k.customer_id)
SELECT customer_id, CAST(supplied_rows AS BIGINT) AS supplied_rows,
  CAST(total_orders AS BIGINT) AS total_orders, CAST(total_items AS BIGINT) AS total_items,
  CAST(total_spent AS DECIMAL(28, 2)) AS total_spent,
  CASE WHEN NOT is_customer THEN 'unknown_customer'
       WHEN supplied_rows = 0 THEN 'missing'
       WHEN supplied_rows > 1 THEN 'conflict'
       WHEN coalesce(s_orders = total_orders AND s_items = total_items
                     AND s_spent = total_spent, false) THEN 'match'
       ELSE 'mismatch' END AS status
FROM joined
