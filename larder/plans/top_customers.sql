-- needs: report_view
-- The 10 values of customer_id with the most distinct order_id values, ties to the smaller customer_id.
SELECT customer_id, n, rank FROM (
  SELECT customer_id, n, CAST(row_number() OVER (ORDER BY n DESC, customer_id) AS BIGINT) AS rank
  FROM (SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS n
        FROM report_view WHERE customer_id IS NOT NULL GROUP BY customer_id) AS counts) AS ranked
WHERE rank <= 10
