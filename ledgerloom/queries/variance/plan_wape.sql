-- uses: gold_publish
WITH cells AS (
    SELECT entity_id, scenario, month_start, measure_name, amount
    FROM gold_publish UNPIVOT (amount FOR measure_name IN (revenue, opex, operating_income))
)
SELECT entity_id, p.scenario, measure_name, count(*)::INTEGER AS months,
       sum(abs(a.amount - p.amount)) AS absolute_error, sum(abs(a.amount)) AS absolute_actual,
       absolute_error / nullif(absolute_actual, 0) AS wape
FROM cells p JOIN cells a USING (entity_id, month_start, measure_name)
WHERE a.scenario = 'actual' AND p.scenario != 'actual'
GROUP BY entity_id, p.scenario, measure_name
