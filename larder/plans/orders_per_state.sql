-- needs: report_view
-- Distinct orders per state.
SELECT state, CAST(count(DISTINCT order_id) AS BIGINT) AS n
FROM report_view WHERE state IS NOT NULL GROUP BY state
