-- needs: report_view
-- Mean reported spend over the view's rows.
SELECT CAST(sum(total_spent) AS DOUBLE) / count(total_spent) AS avg_spent FROM report_view
