-- needs: clean_customers
-- Distinct orders per state among landed orders of known customers.
SELECT c.state, CAST(count(DISTINCT o.order_id) AS BIGINT) AS n
FROM meal_orders AS o JOIN clean_customers AS c ON c.customer_id = o.customer_id
WHERE c.state IS NOT NULL AND o.order_id IS NOT NULL
GROUP BY c.state
