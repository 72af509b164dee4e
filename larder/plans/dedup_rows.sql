-- Distinct landed orders over the eight order fields.
SELECT DISTINCT order_id, customer_id, items, aperitifs, appetizers, entrees, desserts, total
FROM meal_orders
