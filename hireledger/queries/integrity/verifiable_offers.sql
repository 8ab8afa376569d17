SELECT event_id, candidate_id, job_id, offer_hash, offer_payload
FROM hiring_events
WHERE COLUMNS(['offer_signed_time', 'offer_hash']) IS NOT NULL
