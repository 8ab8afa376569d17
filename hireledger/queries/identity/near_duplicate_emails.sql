-- A gap is what lies before and after one character, or one place between characters.
-- Two addresses are one edit apart exactly if they share a gap.
WITH addresses AS (
    SELECT translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS address,
           count(*) AS registrations
    FROM candidates
    WHERE contains(email, '@')
    GROUP BY address
), gaps AS (
    SELECT address, registrations, left(address, i) AS head, substr(address, i + 1 + width) AS tail
    FROM (SELECT *, unnest(range(length(address) + 1)) AS i FROM addresses), range(2) AS w(width)
)
SELECT DISTINCT a.address AS email_a, b.address AS email_b,
       a.registrations AS candidates_a, b.registrations AS candidates_b
FROM gaps a JOIN gaps b USING (head, tail)
WHERE a.address < b.address
