SELECT event_id,
       round((epoch_us(shortlist_time) - epoch_us(application_time)) / 36e6) / 100
           AS hours_to_shortlist,
       round((epoch_us(interview_time) - epoch_us(shortlist_time)) / 36e6) / 100
           AS hours_to_interview,
       round((epoch_us(offer_generated_time) - epoch_us(interview_time)) / 36e6) / 100
           AS hours_to_offer,
       round((epoch_us(offer_signed_time) - epoch_us(offer_generated_time)) / 36e6) / 100
           AS hours_to_sign
FROM hiring_events JOIN candidates USING (candidate_id)
WHERE hours_to_shortlist + hours_to_interview + hours_to_offer + hours_to_sign IS NOT NULL
