-- needs: settle_orders
-- Orders shared by two dishes of different courses, and the lift over chance.
WITH dishes AS (
  SELECT order_id, course, place, trim(nfc_normalize(lower(dish)), ' ') AS dish
  FROM (SELECT order_id, 'aperitifs' AS course, 1 AS place, aperitifs AS dish FROM settle_orders
        UNION ALL SELECT order_id, 'appetizers', 2, appetizers FROM settle_orders
        UNION ALL SELECT order_id, 'entrees', 3, entrees FROM settle_orders
        UNION ALL SELECT order_id, 'desserts', 4, desserts FROM settle_orders)),
pairs AS (
  SELECT a.course AS course_a, a.dish AS dish_a, b.course AS course_b, b.dish AS dish_b, count(*) AS orders
  FROM dishes AS a JOIN dishes AS b ON a.order_id = b.order_id AND a.place < b.place
  WHERE a.dish <> '' AND b.dish <> '' GROUP BY ALL)
SELECT *, CAST(orders AS DOUBLE) * sum(orders) OVER (PARTITION BY course_a, course_b)
    / (sum(orders) OVER (PARTITION BY course_a, course_b, dish_a)
       * sum(orders) OVER (PARTITION BY course_a, course_b, dish_b)) AS lift
FROM pairs
