SELECT count(*) FILTER (tamper_detected = 1) AS tampered_count,
       count(*) FILTER (verification_status = 'verified') AS verified_count,
       count(*) - count(offer_signed_time) AS unsigned_count,
       tampered_count > 0 AS any_tampering
FROM hiring_events
