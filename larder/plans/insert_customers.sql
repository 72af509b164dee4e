-- needs: table_customer_info
-- Customer info plus every insert request, as typed.
SELECT * FROM table_customer_info
UNION ALL
SELECT customer_id, name, phone_number, address, city, state, zip_code, email
FROM info_changes WHERE lower(trim(op)) = 'insert'
