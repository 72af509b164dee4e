-- needs: table_customer_stats
-- Reported total order counts for each 'stats' request.
SELECT r.request_id, s.customer_id, s.total_orders AS TOTAL_ORDERS FROM lookup_requests AS r
JOIN table_customer_stats AS s ON s.customer_id = r.customer_id
WHERE r.topic = 'stats'
