-- needs: report_view
-- Per state: customers, customers with an order, spend over distinct (order, bill) pairs, and
-- that spend per customer (customers without orders count as zero) and per ordering customer.
WITH counts AS (
  SELECT state, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
         CAST(count(DISTINCT CASE WHEN order_id IS NOT NULL THEN customer_id END) AS BIGINT)
           AS ordering_customers
  FROM report_view WHERE state IS NOT NULL GROUP BY state),
bills AS (
  SELECT state, CAST(sum(total) AS DECIMAL(28, 2)) AS spend FROM (
    SELECT DISTINCT state, order_id, total FROM report_view
    WHERE state IS NOT NULL AND order_id IS NOT NULL AND total IS NOT NULL) AS pairs
  GROUP BY state)
SELECT c.state, c.customers, c.ordering_customers, b.spend,
  CASE WHEN c.customers > 0
       THEN CAST(coalesce(b.spend, 0) AS DOUBLE) / c.customers END AS spend_per_customer,
  CASE WHEN c.ordering_customers > 0
       THEN CAST(coalesce(b.spend, 0) AS DOUBLE) / c.ordering_customers END
    AS spend_per_ordering_customer
FROM counts AS c LEFT JOIN bills AS b ON b.state = c.state
