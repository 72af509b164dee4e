-- needs: join_top_customer_details
-- One detail row per top customer: its row with the smallest order_id, NULLs last.
SELECT customer_id, unique_orders_count, name, email, phone_number FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY order_id NULLS LAST, name NULLS FIRST, email NULLS FIRST,
               phone_number NULLS FIRST) AS pick
  FROM join_top_customer_details) AS ranked
WHERE pick = 1
