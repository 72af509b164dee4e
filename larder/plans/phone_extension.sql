-- Phone extension per demographic row.
SELECT src_file, src_pos, coalesce(regexp_extract(phone_number, 'x(.+)', 1), '') AS extension
FROM guest_profiles
