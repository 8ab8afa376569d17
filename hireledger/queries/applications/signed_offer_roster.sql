SELECT row_number() OVER (ORDER BY name, event_id) AS list_position,
       event_id, candidate_id, name,
       name || ' (' || left(candidate_id, 8) || '…)' AS label,
       offer_hash, offer_payload, verification_status
FROM hiring_events JOIN candidates USING (candidate_id)
WHERE offer_signed_time IS NOT NULL AND offer_hash IS NOT NULL
