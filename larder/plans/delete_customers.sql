-- needs: table_customer_info
-- Customer info without the keys named by delete requests.
SELECT * FROM table_customer_info AS i
WHERE NOT EXISTS (SELECT 1 FROM info_changes AS c
                  WHERE lower(trim(c.op)) = 'delete' AND c.customer_id = i.customer_id)
