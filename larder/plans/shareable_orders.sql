-- needs: settle_orders, clean_customers
-- Orders with as much of the customer's place as ten customers share; tokens, which depend on a secret, are left out.
WITH people AS (
  SELECT customer_id, nullif(lower(trim(state, ' ')), '') AS state, nullif(substr(zip_code, 1, 3), '') AS zip_area
  FROM clean_customers WHERE customer_id IN (SELECT customer_id FROM settle_orders)),
pairs AS (
  SELECT *, state IS NOT NULL AND zip_area IS NOT NULL AND count(*) OVER (PARTITION BY state, zip_area) >= 10 AS shows_both
  FROM people),
states AS (
  SELECT *, NOT shows_both AND state IS NOT NULL
    AND count(*) OVER (PARTITION BY state, shows_both) >= 10 AS shows_state
  FROM pairs),
shown AS (
  SELECT *, shows_both OR shows_state OR count(*) OVER (PARTITION BY shows_both OR shows_state) >= 10 AS stays FROM states)
SELECT CASE WHEN shows_both OR shows_state THEN s.state END AS state, CASE WHEN shows_both THEN zip_area END AS zip_area,
  CAST(date_trunc('month', first_received_at) AS DATE) AS order_month, items, aperitifs, appetizers, entrees, desserts, total
FROM settle_orders JOIN shown AS s USING (customer_id) WHERE stays
