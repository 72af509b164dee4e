-- needs: report_view
-- The 10 values of aperitifs with the most distinct order_id values, ties to the smaller aperitifs.
SELECT aperitifs, n, rank FROM (
  SELECT aperitifs, n, CAST(row_number() OVER (ORDER BY n DESC, aperitifs) AS BIGINT) AS rank
  FROM (SELECT aperitifs, CAST(count(DISTINCT order_id) AS BIGINT) AS n
        FROM report_view WHERE aperitifs IS NOT NULL GROUP BY aperitifs) AS counts) AS ranked
WHERE rank <= 10
