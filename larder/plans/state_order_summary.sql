-- needs: report_view
-- Per state: distinct orders, distinct customers, spend over distinct (order, bill) pairs.
WITH counts AS (
  SELECT state, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
  FROM report_view WHERE state IS NOT NULL GROUP BY state),
bills AS (
  SELECT state, CAST(sum(total) AS DECIMAL(28, 2)) AS spend FROM (
    SELECT DISTINCT state, order_id, total FROM report_view
    WHERE state IS NOT NULL AND order_id IS NOT NULL AND total IS NOT NULL) AS pairs
  GROUP BY state)
SELECT c.state, c.orders, c.customers, b.spend
FROM counts AS c LEFT JOIN bills AS b ON b.state = c.state
