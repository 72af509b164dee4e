-- Per day of first receipt: distinct orders, distinct customers and the sum of their bills.
WITH firsts AS (
  SELECT order_id, customer_id, total, CAST(min(received_at) AS DATE) AS day
  FROM meal_orders
  GROUP BY order_id, customer_id, items, aperitifs, appetizers, entrees, desserts, total)
SELECT day, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(sum(total) AS DECIMAL(28, 2)) AS spend
FROM firsts GROUP BY day
