-- Normalized phone per demographic row.
WITH phones AS (
  SELECT src_file, src_pos, phone_number,
    coalesce(regexp_extract(phone_number, 'x(.+)', 1), '') AS ext,
    regexp_replace(regexp_replace(phone_number, 'x.+', ''), '[^\p{Nd}]', '', 'g') AS digits
  FROM guest_profiles)
SELECT src_file, src_pos,
  CASE WHEN phone_number IS NOT NULL THEN
    CASE WHEN length(digits) BETWEEN 10 AND 13 THEN
        CASE WHEN length(digits) > 10
             THEN '+' || substring(digits, 1, length(digits) - 10) || ' ' ELSE '' END
        || '(' || substring(right(digits, 10), 1, 3) || ') '
        || substring(right(digits, 10), 4, 3) || '-' || substring(right(digits, 10), 7, 4)
      ELSE digits END
    || CASE WHEN ext <> '' THEN ' x ' || ext ELSE '' END
  END AS phone_number
FROM phones
