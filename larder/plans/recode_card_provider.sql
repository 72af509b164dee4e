-- Card provider per demographic row, 'VISA 13 digit' relabelled.
SELECT src_file, src_pos,
  CASE WHEN credit_card_provider = 'VISA 13 digit' THEN 'VISA 16 digit'
       ELSE credit_card_provider END AS credit_card_provider
FROM guest_profiles
