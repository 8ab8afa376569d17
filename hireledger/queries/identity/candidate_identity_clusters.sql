WITH RECURSIVE folded AS (
    SELECT candidate_id, job_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS address,
           translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS person
    FROM candidates
), links (source, target) AS (
    SELECT a.candidate_id, b.candidate_id
    FROM folded a JOIN folded b USING (address)
    WHERE contains(address, '@')
    UNION
    SELECT a.candidate_id, b.candidate_id
    FROM folded a JOIN folded b USING (person, job_id)
    WHERE person != ''
), reachable (candidate_id, other) AS (
    SELECT candidate_id, candidate_id FROM candidates
    UNION
    SELECT candidate_id, target FROM reachable JOIN links ON source = other
)
SELECT candidate_id, min(other) AS person_id, count(*) AS registrations
FROM reachable
GROUP BY candidate_id
