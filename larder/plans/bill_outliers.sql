-- needs: settle_orders
-- Bills beyond 1.5 interquartile ranges from the quartiles of orders with as many items.
WITH placed AS (
  SELECT order_id, customer_id, items, total, count(*) OVER (PARTITION BY items) AS n,
    row_number() OVER (PARTITION BY items ORDER BY total) - 1 AS place
  FROM settle_orders WHERE items IS NOT NULL AND total IS NOT NULL),
quartiles AS (
  -- Four times each quartile: the bills on both sides, weighted by how near the quartile is.
  SELECT items,
    sum(CASE WHEN place = (n - 1) // 4 THEN total * (4 - (n - 1) % 4)
             WHEN place = (n - 1) // 4 + 1 THEN total * ((n - 1) % 4) ELSE 0 END) AS q1,
    sum(CASE WHEN place = 3 * (n - 1) // 4 THEN total * (4 - 3 * (n - 1) % 4)
             WHEN place = 3 * (n - 1) // 4 + 1 THEN total * (3 * (n - 1) % 4) ELSE 0 END) AS q3
  FROM placed GROUP BY items),
usual AS (
  SELECT items, CAST((5 * q1 - 3 * q3) * 0.125 AS DECIMAL(24, 5)) AS usual_low,
    CAST((5 * q3 - 3 * q1) * 0.125 AS DECIMAL(24, 5)) AS usual_high
  FROM quartiles)
SELECT p.order_id, p.customer_id, p.items, p.total, u.usual_low, u.usual_high
FROM placed AS p JOIN usual AS u USING (items) WHERE p.total < u.usual_low OR p.total > u.usual_high
