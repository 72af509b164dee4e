-- needs: table_customer_info
-- Every customer-info row that ever was, with the requests that added and removed it.
WITH ops AS (
  SELECT *, lower(trim(op)) AS kind FROM info_changes WHERE lower(trim(op)) IN ('insert', 'delete')),
entries AS (
  SELECT *, CAST(NULL AS BIGINT) AS added_by, CAST(NULL AS TIMESTAMP) AS added_at FROM table_customer_info
  UNION ALL
  SELECT customer_id, name, phone_number, address, city, state, zip_code, email, change_id, requested_at
  FROM ops WHERE kind = 'insert'),
deletes AS (SELECT customer_id, change_id, requested_at FROM ops WHERE kind = 'delete')
SELECT e.*, removed.change_id AS removed_by, removed.requested_at AS removed_at
FROM entries AS e LEFT JOIN LATERAL (
  SELECT d.change_id, d.requested_at FROM deletes AS d
  WHERE d.customer_id = e.customer_id
    AND (e.added_by IS NULL OR (d.requested_at, d.change_id) > (e.added_at, e.added_by))
  ORDER BY d.requested_at, d.change_id LIMIT 1) AS removed ON true
