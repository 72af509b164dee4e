-- Dense keys of the distinct demographic records, by first occurrence in source order.
WITH occurrences AS (
  SELECT src_file, src_pos, row_number() OVER (
      PARTITION BY address, city, credit_card_expires, credit_card_number, credit_card_provider,
                   credit_card_security_code, customer_id, email, name, phone_number, state,
                   zip_code
      ORDER BY src_file, src_pos) AS occurrence
  FROM guest_profiles)
SELECT CAST(row_number() OVER (ORDER BY src_file, src_pos) - 1 AS BIGINT) AS customer_id,
       src_file, src_pos
FROM occurrences WHERE occurrence = 1
