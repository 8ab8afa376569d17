WITH observed AS (
    SELECT department,
           coalesce(offer_signed_time <= '2025-04-01', false) AS signed,
           (epoch_us(if(signed, offer_signed_time, '2025-04-01')) - epoch_us(application_time))
               // 86400000000 AS day_no
    FROM hiring_events JOIN candidates USING (candidate_id)
    WHERE application_time <= '2025-04-01' AND (offer_signed_time < application_time) IS NOT TRUE
), signing_days AS (
    SELECT department, day_no, count(*) AS signings FROM observed WHERE signed GROUP BY ALL
), risks AS (
    SELECT d.department, d.day_no::INT AS day_no, count(*) AS at_risk, signings
    FROM signing_days d JOIN observed o ON o.department = d.department AND o.day_no >= d.day_no
    GROUP BY ALL
)
SELECT *,
       product(1 - signings / at_risk) OVER (PARTITION BY department ORDER BY day_no)
           AS unsigned_share
FROM risks
