WITH RECURSIVE kept AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS steps, len(embedding) // 16 AS width
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
),
points AS MATERIALIZED (
    SELECT vec_id, label, part, steps[part * width + 1 : (part + 1) * width] AS point
    FROM (SELECT *, unnest(range(16)) AS part FROM kept)
),
seeds AS (SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM kept ORDER BY vec_id LIMIT 64),
codebooks AS (
    SELECT 0 AS rounds, part, entry, point AS centre FROM seeds JOIN points USING (vec_id)
    UNION ALL
    SELECT rounds + 1, part, entry, list(component ORDER BY place)
    FROM (
        SELECT rounds, part, entry, place,
               coalesce(floor(sum(point[place]) FILTER (nearest) / count_if(nearest))::BIGINT, max(centre[place]))
                   AS component
        FROM (
            SELECT *, unnest(generate_series(1, len(point))) AS place
            FROM (
                SELECT *, 1 = row_number() OVER (
                    PARTITION BY vec_id, part
                    ORDER BY list_sum([(x[1] - x[2]) * (x[1] - x[2]) FOR x IN list_zip(point, centre)]), entry
                ) AS nearest
                FROM codebooks JOIN points USING (part)
                WHERE rounds < 2
            )
        )
        GROUP BY rounds, part, entry, place
    )
    GROUP BY rounds, part, entry
),
assigned AS (
    SELECT vec_id, label, part, entry,
           list_sum([(x[1] - x[2]) * (x[1] - x[2]) FOR x IN list_zip(point, centre)]) AS distance
    FROM codebooks JOIN points USING (part)
    WHERE rounds = 2
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
),
coded AS (
    SELECT vec_id, label, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM assigned
    GROUP BY vec_id, label
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry))
        FROM codebooks WHERE rounds = 2) AS codebooks_sha256
FROM coded
