-- needs: join_customer_orders
-- The ETL's returned rows: the wide relation.
SELECT * FROM join_customer_orders
