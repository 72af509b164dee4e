-- needs: review_missing_card, review_missing_address, review_missing_email, review_missing_phone
-- The customer keys of the four review sets.
SELECT 'card' AS review, customer_id FROM review_missing_card
UNION ALL SELECT 'address', customer_id FROM review_missing_address
UNION ALL SELECT 'email', customer_id FROM review_missing_email
UNION ALL SELECT 'phone', customer_id FROM review_missing_phone
