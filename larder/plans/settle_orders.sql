-- The version of each order that appeared last; larger values win a tie, NULL below every value.
WITH versions AS (
  SELECT order_id, customer_id, items, aperitifs, appetizers, entrees, desserts, total,
    min(received_at) AS appeared_at
  FROM meal_orders GROUP BY ALL),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS versions,
    min(appeared_at) OVER (PARTITION BY order_id) AS first_received_at,
    row_number() OVER (PARTITION BY order_id ORDER BY appeared_at DESC, total DESC NULLS LAST,
      items DESC NULLS LAST, customer_id DESC NULLS LAST, aperitifs DESC NULLS LAST,
      appetizers DESC NULLS LAST, entrees DESC NULLS LAST, desserts DESC NULLS LAST) AS place
  FROM versions)
SELECT order_id, customer_id, items, aperitifs, appetizers, entrees, desserts, total, versions,
  first_received_at, appeared_at AS settled_at
FROM ranked WHERE place = 1
