SELECT event_id, candidate_id,
       application_time, shortlist_time, interview_time, offer_generated_time, offer_signed_time
FROM hiring_events
WHERE least(shortlist_time - application_time, interview_time - shortlist_time,
            offer_generated_time - interview_time, offer_signed_time - offer_generated_time)
      < INTERVAL 0 SECOND
