-- uses: gold_publish
SELECT entity_id, month_start, revenue,
       (row_number() OVER (PARTITION BY entity_id ORDER BY month_start))::INTEGER AS position,
       (count(*) OVER (PARTITION BY entity_id))::INTEGER AS history_months,
       row_number() OVER (PARTITION BY entity_id ORDER BY month_start DESC) <= 6 AS is_holdout
FROM gold_publish
WHERE scenario = 'actual' AND revenue IS NOT NULL
