WITH counts AS (
    SELECT count(*) - count(application_time) AS null_application_time,
           count(*) - count(shortlist_time) AS null_shortlist_time,
           count(*) - count(interview_time) AS null_interview_time,
           count(*) - count(offer_generated_time) AS null_offer_generated,
           count(*) - count(offer_signed_time) AS null_offer_signed,
           count(*) - count(offer_hash) AS null_offer_hash,
           count(*) - count(verification_status) AS null_verification_status
    FROM hiring_events
)
SELECT *, if(null_count > 0, 'WARNING', 'OK') AS status
FROM counts UNPIVOT (null_count FOR check_label IN (COLUMNS(*)))
