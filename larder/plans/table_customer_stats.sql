-- needs: join_customer_orders
-- Published statistics: distinct statistics rows of the wide relation.
SELECT DISTINCT customer_id, total_orders, total_items, total_spent FROM join_customer_orders
