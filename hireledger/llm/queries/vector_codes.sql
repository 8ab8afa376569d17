WITH RECURSIVE kept AS (
    SELECT vec_id, label, list_transform(embedding, lambda c: floor(1024 * c::DOUBLE)::BIGINT) AS x
    FROM embeddings
    WHERE len(list_filter(embedding, lambda c: isfinite(c))) = len(embedding)
),
parts AS (
    SELECT vec_id, part, x[part * len(x) // 4 + 1 : (part + 1) * len(x) // 4] AS point
    FROM kept, range(4) AS positions(part)
),
codebooks(rounds, part, entry, centre) AS (
    SELECT 0, part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, point
    FROM parts
    QUALIFY entry < 256
    UNION ALL
    SELECT rounds + 1, part, entry, coalesce(mean, centre)
    FROM codebooks
    LEFT JOIN (
        SELECT part, entry, list(component ORDER BY place) AS mean
        FROM (
            SELECT part, entry, place, floor(sum(component) / count(*))::BIGINT AS component
            FROM (
                SELECT part, entry, unnest(point) AS component, generate_subscripts(point, 1) AS place
                FROM (
                    SELECT part, point, min((
                        list_sum(list_transform(point, lambda c, i: (c - centre[i]) * (c - centre[i]))),
                        entry
                    ))[2] AS entry
                    FROM parts JOIN codebooks USING (part)
                    GROUP BY vec_id, part, point
                )
            )
            GROUP BY ALL
        )
        GROUP BY ALL
    ) USING (part, entry)
    WHERE rounds < 4
),
fitted AS (FROM codebooks WHERE rounds = 4),
assigned AS (
    SELECT vec_id, part, entry,
           list_sum(list_transform(point, lambda c, i: (c - centre[i]) * (c - centre[i]))) AS distance
    FROM parts JOIN fitted USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)
SELECT vec_id,
       string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
       sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry)) FROM fitted)
           AS codebooks_sha256
FROM assigned JOIN kept USING (vec_id)
GROUP BY vec_id, label
