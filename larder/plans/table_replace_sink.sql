-- needs: table_customer_info
-- The customer-info table after writing it twice: one copy of its rows.
SELECT * FROM table_customer_info
