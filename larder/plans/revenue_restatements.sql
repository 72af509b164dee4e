-- Every month's revenue in its own book and in each later one; all orders are settled anew for each book.
WITH reports AS (SELECT DISTINCT date_trunc('month', received_at) AS report_month FROM meal_orders),
versions AS (
  SELECT report_month, order_id, customer_id, items, aperitifs, appetizers, entrees, desserts, total,
    min(received_at) AS appeared_at
  FROM meal_orders JOIN reports ON received_at < report_month + INTERVAL 1 MONTH GROUP BY ALL),
books AS (
  SELECT * EXCLUDE (appeared_at), date_trunc('month', min(appeared_at) OVER (PARTITION BY report_month, order_id)) AS month
  FROM versions
  QUALIFY row_number() OVER (PARTITION BY report_month, order_id ORDER BY appeared_at DESC, total DESC NULLS LAST,
    items DESC NULLS LAST, customer_id DESC NULLS LAST, aperitifs DESC NULLS LAST, appetizers DESC NULLS LAST,
    entrees DESC NULLS LAST, desserts DESC NULLS LAST) = 1)
SELECT CAST(b.month AS DATE) AS month, CAST(b.report_month AS DATE) AS report_month, count(*) AS orders,
  CAST(coalesce(sum(b.total), 0) AS DECIMAL(28, 2)) AS revenue,
  CAST(coalesce(sum(b.total), 0) - coalesce(sum(o.total), 0) AS DECIMAL(28, 2)) AS restated,
  count(*) FILTER ((b.customer_id, b.items, b.aperitifs, b.appetizers, b.entrees, b.desserts, b.total)
    IS DISTINCT FROM (o.customer_id, o.items, o.aperitifs, o.appetizers, o.entrees, o.desserts, o.total)) AS corrected_orders
FROM books AS b JOIN books AS o ON o.order_id = b.order_id AND o.report_month = b.month
GROUP BY b.month, b.report_month
