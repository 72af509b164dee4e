-- needs: table_customer_info
-- Distinct customer-info rows for each 'info' request.
SELECT r.request_id, i.* FROM lookup_requests AS r
JOIN (SELECT DISTINCT * FROM table_customer_info) AS i ON i.customer_id = r.customer_id
WHERE r.topic = 'info'
