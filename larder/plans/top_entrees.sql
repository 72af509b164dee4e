-- needs: report_view
-- The 10 values of entrees with the most distinct order_id values, ties to the smaller entrees.
SELECT entrees, n, rank FROM (
  SELECT entrees, n, CAST(row_number() OVER (ORDER BY n DESC, entrees) AS BIGINT) AS rank
  FROM (SELECT entrees, CAST(count(DISTINCT order_id) AS BIGINT) AS n
        FROM report_view WHERE entrees IS NOT NULL GROUP BY entrees) AS counts) AS ranked
WHERE rank <= 10
