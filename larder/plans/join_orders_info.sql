-- needs: table_orders, table_customer_info
-- Published orders with customer info.
SELECT o.*, i.name, i.phone_number, i.address, i.city, i.state, i.zip_code, i.email
FROM table_orders AS o LEFT JOIN table_customer_info AS i ON i.customer_id = o.customer_id
