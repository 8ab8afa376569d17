SELECT row_number() OVER (ORDER BY verified_at DESC NULLS LAST, log_id DESC)::INT AS list_position,
       *
FROM verification_log
QUALIFY list_position <= 50
