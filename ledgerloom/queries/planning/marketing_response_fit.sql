-- uses: gold_publish
WITH points AS (
    SELECT entity_id, marketing_spend, ln(1 + marketing_spend / reference_spend) AS x, gross_logo_adds AS y
    FROM gold_publish JOIN entity_assumptions USING (entity_id)
    WHERE scenario = 'actual' AND gross_logo_adds IS NOT NULL AND marketing_spend >= 0
),
counts AS (SELECT entity_id, count(*) AS n FROM points GROUP BY ALL),
fits AS (
    SELECT entity_id, covar_pop(x, y) / var_pop(x) AS b, avg(y) - b * avg(x) AS a, pow(corr(x, y), 2) AS r_squared
    FROM points
    GROUP BY entity_id
    HAVING count(*) >= 12 AND count(DISTINCT marketing_spend) > 1 AND count(DISTINCT y) > 1
)
SELECT entity_id, coalesce(n, 0)::INTEGER AS months, if(a IS NULL, 'no_fit', 'ok') AS status,
       a AS fitted_base_adds, b / nullif(a, 0) AS fitted_alpha, r_squared
FROM entity_assumptions LEFT JOIN counts USING (entity_id) LEFT JOIN fits USING (entity_id)
