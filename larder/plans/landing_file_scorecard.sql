-- needs: clean_customers
-- Per landing file: rows, rows first seen in it, and rows with NULLs, unknown customers or odd values.
WITH firsts AS (
  SELECT order_id, customer_id, items, aperitifs, appetizers, entrees, desserts, total,
    min(src_file) AS first_file
  FROM meal_orders GROUP BY ALL),
new AS (SELECT first_file AS src_file, count(*) AS new_rows FROM firsts GROUP BY first_file),
files AS (
  SELECT src_file, count(*) AS file_rows,
    count(*) FILTER (WHERE customer_id IS NULL OR items IS NULL OR total IS NULL) AS null_rows,
    count(*) FILTER (WHERE customer_id IS NOT NULL
      AND customer_id NOT IN (SELECT customer_id FROM clean_customers)) AS unknown_customer_rows,
    count(*) FILTER (WHERE items NOT BETWEEN 1 AND 10 OR total NOT BETWEEN 100 AND 1000) AS out_of_range_rows
  FROM meal_orders GROUP BY src_file)
SELECT src_file, file_rows, coalesce(new_rows, 0) AS new_rows,
  file_rows - coalesce(new_rows, 0) AS repeated_rows, null_rows, unknown_customer_rows, out_of_range_rows
FROM files LEFT JOIN new USING (src_file)
