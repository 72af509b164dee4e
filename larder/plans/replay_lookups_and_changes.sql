-- needs: customer_info_history
-- The distinct customer-info rows each lookup saw at the moment it was made.
SELECT DISTINCT r.request_id, h.customer_id, h.name, h.phone_number, h.address, h.city, h.state, h.zip_code,
  h.email
FROM lookup_requests AS r JOIN customer_info_history AS h ON h.customer_id = r.customer_id
WHERE r.topic = 'info' AND (h.added_at IS NULL OR h.added_at <= r.requested_at)
  AND (h.removed_at IS NULL OR h.removed_at > r.requested_at)
