-- needs: join_customer_orders
-- Published customer info: distinct info rows of the wide relation, email last.
SELECT DISTINCT customer_id, name, phone_number, address, city, state, zip_code, email
FROM join_customer_orders
