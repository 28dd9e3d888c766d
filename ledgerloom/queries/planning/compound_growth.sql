-- uses: phased_grid
-- In closed form: so many months at the driver's own rate, and so many at the steered one.
WITH rates AS (
    SELECT entity_id, scenario, 'arpu' AS driver, geo AS member_code, plan_month, start_arpu AS opening,
           arpu_growth AS own_rate, arpu_growth + arpu_shock AS yearly_rate
    FROM phased_grid JOIN geo_assumptions USING (entity_id)
    UNION ALL
    SELECT entity_id, scenario, 'headcount', function_code, plan_month, start_headcount, headcount_growth,
           if(headcount_freeze, 0, headcount_growth * CASE function_code
               WHEN 'engineering' THEN mult_engineering
               WHEN 'research' THEN mult_research
               WHEN 'sales_marketing' THEN mult_sales_marketing
               WHEN 'g_and_a' THEN mult_g_and_a
               WHEN 'operations' THEN mult_operations END)
    FROM phased_grid JOIN function_assumptions USING (entity_id)
),
spans AS (
    SELECT *, least(greatest(plan_month - 5, 0), 12) AS steered_months,
           max(yearly_rate) FILTER (plan_month = 6) OVER (PARTITION BY entity_id, scenario, driver, member_code)
               AS steered_rate
    FROM rates
)
SELECT entity_id, scenario, driver, member_code, plan_month, yearly_rate,
       opening * pow(1 + own_rate, (plan_month + 1 - steered_months) / 12) * pow(1 + steered_rate, steered_months / 12)
           AS level
FROM spans
WHERE scenario != 'base_plan'
