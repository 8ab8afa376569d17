WITH split AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row,
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT row, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
windows AS (
    SELECT
        row,
        place,
        word,
        place + 34 <= n_words AS is_whole,
        string_agg(word, ' ') OVER (
            PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
        ) AS sequence
    FROM words
),
counted AS (
    SELECT row, place, word, is_whole AND count(*) OVER (PARTITION BY sequence) > 1 AS is_repeated
    FROM windows
),
covered AS (
    SELECT
        row,
        place,
        word,
        bool_or(is_repeated) OVER (
            PARTITION BY row ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
        ) AS is_removed
    FROM counted
),
cleaned AS (
    SELECT
        row,
        count(*) FILTER (is_removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed) AS kept
    FROM covered
    GROUP BY row
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM split
LEFT JOIN cleaned USING (row)
