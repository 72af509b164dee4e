-- needs: report_view
-- The 10 values of state with the fewest distinct order_id values, ties to the smaller state.
SELECT state, n, rank FROM (
  SELECT state, n, CAST(row_number() OVER (ORDER BY n ASC, state) AS BIGINT) AS rank
  FROM (SELECT state, CAST(count(DISTINCT order_id) AS BIGINT) AS n
        FROM report_view WHERE state IS NOT NULL GROUP BY state) AS counts) AS ranked
WHERE rank <= 10
