-- Cleaned customers: distinct demographic records (NULL equal to NULL) keyed 0..N-1 by
-- first occurrence in (src_file, src_pos) order, with card and phone fields cleaned.
WITH occurrences AS (
  SELECT *, row_number() OVER (
      PARTITION BY address, city, credit_card_expires, credit_card_number, credit_card_provider,
                   credit_card_security_code, customer_id, email, name, phone_number, state,
                   zip_code
      ORDER BY src_file, src_pos) AS occurrence
  FROM guest_profiles),
keyed AS (
  SELECT CAST(row_number() OVER (ORDER BY src_file, src_pos) - 1 AS BIGINT) AS customer_key, *
  FROM occurrences WHERE occurrence = 1),
phones AS (
  SELECT *,
    coalesce(regexp_extract(phone_number, 'x(.+)', 1), '') AS ext,
    regexp_replace(regexp_replace(phone_number, 'x.+', ''), '[^\p{Nd}]', '', 'g') AS digits
  FROM keyed)
SELECT customer_key AS customer_id, address, city, credit_card_expires,
  CASE WHEN length(credit_card_number) IN (15, 16) THEN credit_card_number END
    AS credit_card_number,
  CASE WHEN credit_card_provider = 'VISA 13 digit' THEN 'VISA 16 digit'
       ELSE credit_card_provider END AS credit_card_provider,
  credit_card_security_code, email, name,
  CASE WHEN phone_number IS NOT NULL THEN
    CASE WHEN length(digits) BETWEEN 10 AND 13 THEN
        CASE WHEN length(digits) > 10
             THEN '+' || substring(digits, 1, length(digits) - 10) || ' ' ELSE '' END
        || '(' || substring(right(digits, 10), 1, 3) || ') '
        || substring(right(digits, 10), 4, 3) || '-' || substring(right(digits, 10), 7, 4)
      ELSE digits END
    || CASE WHEN ext <> '' THEN ' x ' || ext ELSE '' END
  END AS phone_number,
  state, zip_code
FROM phones
