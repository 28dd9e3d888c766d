-- uses: gold_publish
SELECT entity_id, scenario, month_start, revenue, cogs, opex, operating_income, net_income, headcount_total, cash
FROM gold_publish
WHERE scenario IN ('actual', 'base_plan') AND quarter = '2025-Q3'
