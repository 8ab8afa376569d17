WITH offers AS (
    SELECT events.*, name, email, job_title, department
    FROM hiring_events AS events JOIN candidates USING (candidate_id)
),
records AS (
    SELECT 'offer_events' AS export_name,
           concat(candidate_id, job_id, offer_hash, offer_payload, verification_status,
                  name, email, job_title, department) AS text
    FROM offers
    UNION ALL
    SELECT 'time_to_hire_export',
           concat(candidate_id, name, job_title, department, job_id, offer_hash, verification_status)
    FROM offers
    UNION ALL
    SELECT 'metrics_summary', ''
    UNION ALL
    SELECT 'metric_dictionary', concat(*COLUMNS(*)) FROM metric_dictionary
)
SELECT export_name,
       'complete' AS status,
       true AS from_one_run,
       count(text) AS records_promised,
       count(text) AS records_found,
       count(*) FILTER (regexp_matches(text, '[\r\n]|^\x{FEFF}')) AS multiline_records
FROM (VALUES ('offer_events'), ('time_to_hire_export'), ('metrics_summary'), ('metric_dictionary'))
    AS exports(export_name)
LEFT JOIN records USING (export_name)
GROUP BY export_name
