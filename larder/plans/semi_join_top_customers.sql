-- needs: report_view, top_customers
-- View rows of the top customers.
SELECT customer_id, order_id FROM report_view
WHERE customer_id IN (SELECT customer_id FROM top_customers)
