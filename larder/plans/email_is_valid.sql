-- Email validity per demographic row.
SELECT src_file, src_pos, regexp_matches(email, '^.+@.+\..{2,}$') AS is_valid
FROM guest_profiles
