-- needs: table_customer_info
-- Customer info after inserts and deletes in (requested_at, change_id) order: a row survives
-- when no delete of its key comes after it.
WITH last_delete AS (
  SELECT customer_id, max((requested_at, change_id)) AS position
  FROM info_changes WHERE lower(trim(op)) = 'delete' AND customer_id IS NOT NULL
  GROUP BY customer_id)
SELECT i.* FROM table_customer_info AS i
WHERE NOT EXISTS (SELECT 1 FROM last_delete AS d WHERE d.customer_id = i.customer_id)
UNION ALL
SELECT c.customer_id, c.name, c.phone_number, c.address, c.city, c.state, c.zip_code, c.email
FROM info_changes AS c LEFT JOIN last_delete AS d ON d.customer_id = c.customer_id
WHERE lower(trim(c.op)) = 'insert'
  AND (d.position IS NULL OR (c.requested_at, c.change_id) > d.position)
