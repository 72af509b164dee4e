-- Rows, distinct rows and repeats of each raw input.
WITH p AS (SELECT count(*) AS copies FROM guest_profiles
           GROUP BY address, city, credit_card_expires, credit_card_number,
             credit_card_provider, credit_card_security_code, customer_id, email, name,
             phone_number, state, zip_code),
o AS (SELECT count(*) AS copies FROM meal_orders
      GROUP BY order_id, customer_id, items, aperitifs, appetizers, entrees, desserts, total),
s AS (SELECT count(*) AS copies FROM guest_stats
      GROUP BY customer_id, total_orders, total_items, total_spent)
SELECT 'guest_profiles' AS table_name, CAST(sum(copies) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated FROM p
UNION ALL
SELECT 'meal_orders', CAST(sum(copies) AS BIGINT), CAST(count(*) AS BIGINT),
       CAST(sum(copies) - count(*) AS BIGINT) FROM o
UNION ALL
SELECT 'guest_stats', CAST(sum(copies) AS BIGINT), CAST(count(*) AS BIGINT),
       CAST(sum(copies) - count(*) AS BIGINT) FROM s
