-- uses: plan_grid, adjustment_factors
WITH rates AS (
    SELECT *, if(headcount_freeze, 0, headcount_growth * CASE function_code
        WHEN 'engineering' THEN mult_engineering
        WHEN 'research' THEN mult_research
        WHEN 'sales_marketing' THEN mult_sales_marketing
        WHEN 'g_and_a' THEN mult_g_and_a
        WHEN 'operations' THEN mult_operations END) AS rate
    FROM plan_grid JOIN function_assumptions USING (entity_id)
),
overruns AS (
    SELECT entity_id, plan_month, member_code AS function_code, factor
    FROM adjustment_factors
    WHERE kind = 'hiring_overrun'
)
SELECT entity_id, scenario, plan_month, function_code,
       start_headcount * product(pow(1 + rate, 1 / 12)) OVER so_far * coalesce(factor, 1) AS headcount,
       headcount * annual_pay / 12 AS cash_comp,
       cash_comp * sbc_rate AS sbc
FROM rates LEFT JOIN overruns USING (entity_id, plan_month, function_code)
WINDOW so_far AS (PARTITION BY entity_id, scenario, function_code ORDER BY plan_month)
