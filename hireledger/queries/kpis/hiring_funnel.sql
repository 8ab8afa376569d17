WITH stages (stage_order, stage, stage_count) AS (
    SELECT 1, 'Applied', count(*) FROM hiring_events
    UNION ALL SELECT 2, 'Shortlisted', count(shortlist_time) FROM hiring_events
    UNION ALL SELECT 3, 'Interviewed', count(interview_time) FROM hiring_events
    UNION ALL SELECT 4, 'Offer Generated', count(offer_generated_time) FROM hiring_events
    UNION ALL SELECT 5, 'Offer Signed', count(offer_signed_time) FROM hiring_events
    UNION ALL SELECT 6, 'Offer Verified', count(*) FROM hiring_events
              WHERE verification_status = 'verified'
)
SELECT *, 1e2 * stage_count / (SELECT nullif(count(*), 0) FROM hiring_events) AS pct_of_applied
FROM stages
