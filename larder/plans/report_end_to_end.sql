-- needs: average_spend, top_states_by_orders, bottom_states_by_orders, top_states_by_customers, top_aperitifs, top_appetizers, top_entrees, top_desserts, top_customer_contacts
-- The whole report as one result set.
SELECT 'average_spend' AS report, CAST(1 AS BIGINT) AS rank, CAST(NULL AS VARCHAR) AS label,
       avg_spent AS value FROM average_spend
UNION ALL SELECT 'top_states_by_orders', rank, state, CAST(n AS DOUBLE) FROM top_states_by_orders
UNION ALL SELECT 'bottom_states_by_orders', rank, state, CAST(n AS DOUBLE)
  FROM bottom_states_by_orders
UNION ALL SELECT 'top_states_by_customers', rank, state, CAST(n AS DOUBLE)
  FROM top_states_by_customers
UNION ALL SELECT 'top_aperitifs', rank, aperitifs, CAST(n AS DOUBLE) FROM top_aperitifs
UNION ALL SELECT 'top_appetizers', rank, appetizers, CAST(n AS DOUBLE) FROM top_appetizers
UNION ALL SELECT 'top_entrees', rank, entrees, CAST(n AS DOUBLE) FROM top_entrees
UNION ALL SELECT 'top_desserts', rank, desserts, CAST(n AS DOUBLE) FROM top_desserts
UNION ALL SELECT 'top_customer_contacts', rank, CAST(customer_id AS VARCHAR),
  CAST(unique_orders_count AS DOUBLE) FROM top_customer_contacts
