WITH spellings AS (
    SELECT '"([ !#-\[\]-~]|\\["\\nrtbf]|\\u(000[0-7bef]|001[0-9a-f]|007f|00[89a-f][0-9a-f]'
           || '|0[1-9a-f][0-9a-f]{2}|[1-9a-f][0-9a-f]{3}))*"' AS text,
           '(0|-?[1-9][0-9]{0,17})' AS number
),
judged AS (
    SELECT created_at, offer_payload,
           regexp_full_match(offer_payload,
               '\{"candidate_id": ?' || text || ', ?"job_id": ?' || text || ', ?"job_title": ?' || text
               || ', ?"salary_inr": ?' || number || ', ?"offer_date": ?' || text
               || ', ?"issuer": ?' || text || '\}') AS is_standard
    FROM hiring_events, spellings
    WHERE offer_payload IS NOT NULL
)
SELECT date_trunc('week', created_at)::DATE AS load_week,
       count(*) AS payloads,
       count(*) FILTER (NOT is_standard) AS irregular,
       coalesce(sum(strlen(offer_payload)) FILTER (NOT is_standard), 0)::BIGINT AS irregular_bytes,
       max(strlen(offer_payload))::INTEGER AS largest_bytes
FROM judged
GROUP BY ALL
