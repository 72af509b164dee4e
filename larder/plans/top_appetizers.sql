-- needs: report_view
-- The 10 values of appetizers with the most distinct order_id values, ties to the smaller appetizers.
SELECT appetizers, n, rank FROM (
  SELECT appetizers, n, CAST(row_number() OVER (ORDER BY n DESC, appetizers) AS BIGINT) AS rank
  FROM (SELECT appetizers, CAST(count(DISTINCT order_id) AS BIGINT) AS n
        FROM report_view WHERE appetizers IS NOT NULL GROUP BY appetizers) AS counts) AS ranked
WHERE rank <= 10
