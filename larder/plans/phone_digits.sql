-- Phone digits per demographic row, extension removed.
SELECT src_file, src_pos,
  regexp_replace(regexp_replace(phone_number, 'x.+', ''), '[^\p{Nd}]', '', 'g') AS digits
FROM guest_profiles
