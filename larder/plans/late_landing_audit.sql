-- Landed order rows whose landing file is dated after the day they were received.
WITH landed AS (
  SELECT order_id, customer_id, src_file, received_at,
    TRY_CAST(regexp_extract(src_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS landed_on
  FROM meal_orders)
SELECT order_id, customer_id, src_file, received_at, landed_on,
  CAST(date_diff('day', CAST(received_at AS DATE), landed_on) AS BIGINT) AS delay_days
FROM landed WHERE landed_on > CAST(received_at AS DATE)
