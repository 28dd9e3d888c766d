-- uses: plan_grid, policies, customer_rollforward, subscription_revenue, market_ramp, unit_economics
-- uses: marketing_response, headcount_plan, variable_costs
-- The projection down to operating income and working capital.
WITH people AS (
    SELECT entity_id, scenario, plan_month, sum(headcount) AS heads, sum(sbc) AS stock_pay
    FROM headcount_plan
    GROUP BY ALL
),
shares AS (SELECT entity_id, function_code, unnest(allocation, recursive := true) FROM function_assumptions),
pay AS (
    SELECT entity_id, scenario, plan_month,
           sum(cash_comp * fraction) FILTER (pl_line = 'cogs') AS cogs_pay,
           sum(cash_comp * fraction) FILTER (pl_line = 'rnd_expense') AS rnd_expense_pay,
           sum(cash_comp * fraction) FILTER (pl_line = 'snm_expense') AS snm_expense_pay,
           sum(cash_comp * fraction) FILTER (pl_line = 'gna_expense') AS gna_expense_pay
    FROM headcount_plan JOIN shares USING (entity_id, function_code)
    GROUP BY ALL
),
operations AS (
    SELECT *, coalesce(heads, 0) AS headcount_total, coalesce(stock_pay, 0) AS sbc,
           ads_revenue + cloud_revenue + new_geo_revenue + device_revenue AS revenue,
           revenue * capex_pct * capex_mult AS capex
    FROM (SELECT entity_id, scenario, plan_month, month_start, capex_pct, capex_mult FROM plan_grid)
    JOIN policies USING (entity_id)
    JOIN unit_economics USING (entity_id, plan_month)
    JOIN (SELECT entity_id, scenario, plan_month, churn_rate FROM customer_rollforward)
        USING (entity_id, scenario, plan_month)
    JOIN marketing_response USING (entity_id, scenario, plan_month)
    JOIN subscription_revenue USING (entity_id, scenario, plan_month)
    JOIN market_ramp USING (entity_id, scenario, plan_month)
    JOIN variable_costs USING (entity_id, scenario, plan_month)
    LEFT JOIN people USING (entity_id, scenario, plan_month)
    LEFT JOIN pay USING (entity_id, scenario, plan_month)
),
depreciated AS (
    SELECT *, sum(capex / life) OVER (
        PARTITION BY entity_id, scenario ORDER BY plan_month ROWS life - 1 PRECEDING) AS depreciation
    FROM operations
)
SELECT *,
       infra_cost + content_cost + device_cost + coalesce(cogs_pay, 0) + depreciation * dep_cogs_share AS cogs,
       revenue - cogs AS gross_profit,
       coalesce(rnd_expense_pay, 0) + depreciation * (1 - dep_cogs_share) / 2 + 0.45 * sbc AS rnd_expense,
       coalesce(snm_expense_pay, 0) + marketing_spend + 0.25 * sbc AS snm_expense,
       coalesce(gna_expense_pay, 0) + depreciation * (1 - dep_cogs_share) / 2 + 0.30 * sbc AS gna_expense,
       rnd_expense + snm_expense + gna_expense AS opex,
       gross_profit - opex AS operating_income,
       device_revenue AS frontier_revenue,
       revenue - device_revenue AS platform_revenue,
       device_revenue - device_cost - 0.15 * depreciation * dep_cogs_share
           - 0.45 * rnd_expense - 0.10 * snm_expense - 0.12 * gna_expense AS frontier_operating_income,
       operating_income - frontier_operating_income AS platform_operating_income,
       revenue * dso_days / 30.4 AS accounts_receivable,
       (cogs + opex - depreciation - sbc) * dpo_days / 30.4 AS accounts_payable,
       cloud_revenue * deferred_pct * 3 AS deferred_revenue,
       accounts_receivable - accounts_payable - deferred_revenue AS tied_up
FROM depreciated
