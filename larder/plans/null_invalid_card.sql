-- Card number per demographic row, NULL unless 15 or 16 characters long.
SELECT src_file, src_pos,
  CASE WHEN length(credit_card_number) IN (15, 16) THEN credit_card_number END
    AS credit_card_number
FROM guest_profiles
