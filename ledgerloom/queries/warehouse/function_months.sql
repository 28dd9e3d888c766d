-- uses: gold_publish
-- The current rows with one row per function.
SELECT entity_id, scenario, month_start, quarter, 'engineering' AS function_code,
       hc_engineering AS hc, comp_engineering AS comp
FROM gold_publish
UNION ALL
SELECT entity_id, scenario, month_start, quarter, 'research', hc_research, comp_research
FROM gold_publish
UNION ALL
SELECT entity_id, scenario, month_start, quarter, 'sales_marketing', hc_sales_marketing, comp_sales_marketing
FROM gold_publish
UNION ALL
SELECT entity_id, scenario, month_start, quarter, 'g_and_a', hc_g_and_a, comp_g_and_a
FROM gold_publish
UNION ALL
SELECT entity_id, scenario, month_start, quarter, 'operations', hc_operations, comp_operations
FROM gold_publish
