-- The sizes and targets of the source mix. Each step caps the sources that overflow and shares the rest again.
WITH RECURSIVE sizes AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes
    GROUP BY source
),
steps (step, source, source_size, weight, target) AS (
    SELECT 0, source, source_size, weight, -1::DOUBLE FROM sources
    UNION ALL
    SELECT step + 1, source, source_size, weight,
           if(capped, 2 * source_size,
              sum(source_size * if(capped, -0.5, 1.5)) OVER ()::DOUBLE * weight / sum(if(capped, 0, weight)) OVER ())
    FROM (SELECT *, target >= 2 * source_size AS capped FROM steps WHERE step <= (SELECT count(*) FROM sources))
)
SELECT doc_id, size, source_size, target
FROM sizes JOIN steps ON sizes.source IS NOT DISTINCT FROM steps.source
WHERE step = (SELECT max(step) FROM steps)
