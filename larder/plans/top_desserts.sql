-- needs: report_view
-- The 10 values of desserts with the most distinct order_id values, ties to the smaller desserts.
SELECT desserts, n, rank FROM (
  SELECT desserts, n, CAST(row_number() OVER (ORDER BY n DESC, desserts) AS BIGINT) AS rank
  FROM (SELECT desserts, CAST(count(DISTINCT order_id) AS BIGINT) AS n
        FROM report_view WHERE desserts IS NOT NULL GROUP BY desserts) AS counts) AS ranked
WHERE rank <= 10
