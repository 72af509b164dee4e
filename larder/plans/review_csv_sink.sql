-- needs: review_missing_phone
-- The missing-phone review set as text.
SELECT CAST(customer_id AS VARCHAR) AS customer_id, address, city, credit_card_expires,
  credit_card_number, credit_card_provider, credit_card_security_code, email, name,
  phone_number, state, zip_code
FROM review_missing_phone
