-- uses: projected_income, usage_revenue, headcount_plan
WITH RECURSIVE months AS MATERIALIZED (
    SELECT *, depreciation + sbc - (tied_up - lag(tied_up, 1, 0) OVER track) AS non_cash,
           sum(capex) OVER track - sum(depreciation) OVER track AS ppe_net
    FROM projected_income
    WINDOW track AS (PARTITION BY entity_id, scenario ORDER BY plan_month)
),
openings AS (
    SELECT entity_id, scenario, plan_month, opening_cash AS prior_cash FROM months WHERE plan_month = 0
    UNION ALL
    SELECT entity_id, scenario, plan_month + 1,
           prior_cash + non_cash - capex + pretax * if(pretax > 0, 1 - tax_rate, 1)
    FROM (SELECT *, operating_income + prior_cash * interest_rate / 12 AS pretax
          FROM openings JOIN months USING (entity_id, scenario, plan_month))
),
flows AS (
    SELECT *, prior_cash * interest_rate / 12 AS interest_income,
           tax_rate * greatest(0, operating_income + interest_income) AS tax,
           operating_income + interest_income - tax AS net_income,
           net_income + non_cash AS cfo, -capex AS cfi, 0e0 AS cff, cfo + cfi AS net_change_in_cash,
           prior_cash + net_change_in_cash AS cash,
           cash + accounts_receivable + ppe_net + other_assets AS total_assets,
           accounts_payable + deferred_revenue AS total_liabilities
    FROM months JOIN openings USING (entity_id, scenario, plan_month)
),
equity AS (
    SELECT *,
           sum(if(plan_month = 0, 0.6 * (total_assets - total_liabilities), sbc)) OVER track AS paid_in_capital,
           sum(if(plan_month = 0, 0.4 * (total_assets - total_liabilities), net_income)) OVER track
               AS retained_earnings,
           paid_in_capital + retained_earnings AS total_equity
    FROM flows
    WINDOW track AS (PARTITION BY entity_id, scenario ORDER BY plan_month)
),
geos AS (
    SELECT entity_id, scenario, plan_month,
           max(mau) FILTER (geo = 'na') AS mau_na,
           max(arpu) FILTER (geo = 'na') AS arpu_na,
           max(fx) FILTER (geo = 'na') AS fx_na,
           max(adsrev) FILTER (geo = 'na') AS adsrev_na,
           max(mau) FILTER (geo = 'eu') AS mau_eu,
           max(arpu) FILTER (geo = 'eu') AS arpu_eu,
           max(fx) FILTER (geo = 'eu') AS fx_eu,
           max(adsrev) FILTER (geo = 'eu') AS adsrev_eu,
           max(mau) FILTER (geo = 'apac') AS mau_apac,
           max(arpu) FILTER (geo = 'apac') AS arpu_apac,
           max(fx) FILTER (geo = 'apac') AS fx_apac,
           max(adsrev) FILTER (geo = 'apac') AS adsrev_apac,
           max(mau) FILTER (geo = 'latam') AS mau_latam,
           max(arpu) FILTER (geo = 'latam') AS arpu_latam,
           max(fx) FILTER (geo = 'latam') AS fx_latam,
           max(adsrev) FILTER (geo = 'latam') AS adsrev_latam,
           max(mau) FILTER (geo = 'row') AS mau_row,
           max(arpu) FILTER (geo = 'row') AS arpu_row,
           max(fx) FILTER (geo = 'row') AS fx_row,
           max(adsrev) FILTER (geo = 'row') AS adsrev_row
    FROM usage_revenue
    GROUP BY ALL
),
people AS (
    SELECT entity_id, scenario, plan_month,
           max(headcount) FILTER (function_code = 'engineering') AS hc_engineering,
           max(headcount) FILTER (function_code = 'research') AS hc_research,
           max(headcount) FILTER (function_code = 'sales_marketing') AS hc_sales_marketing,
           max(headcount) FILTER (function_code = 'g_and_a') AS hc_g_and_a,
           max(headcount) FILTER (function_code = 'operations') AS hc_operations,
           max(cash_comp) FILTER (function_code = 'engineering') AS comp_engineering,
           max(cash_comp) FILTER (function_code = 'research') AS comp_research,
           max(cash_comp) FILTER (function_code = 'sales_marketing') AS comp_sales_marketing,
           max(cash_comp) FILTER (function_code = 'g_and_a') AS comp_g_and_a,
           max(cash_comp) FILTER (function_code = 'operations') AS comp_operations
    FROM headcount_plan
    GROUP BY ALL
)
SELECT entity_id, scenario, month_start, 'plan' AS run_mode,
       ads_revenue, cloud_revenue, new_geo_revenue, device_revenue, revenue, platform_revenue, frontier_revenue,
       total_mau_m, cloud_customers, cloud_arpu_annual, device_units, marketing_spend, gross_logo_adds, churn_rate,
       compute_units, infra_unit_cost, cogs, gross_profit, rnd_expense, snm_expense, gna_expense, opex,
       operating_income, sbc, interest_income, tax, net_income, platform_operating_income,
       frontier_operating_income, depreciation, capex, headcount_total, hc_engineering, hc_research,
       hc_sales_marketing, hc_g_and_a, hc_operations, comp_engineering, comp_research, comp_sales_marketing,
       comp_g_and_a, comp_operations, cash, accounts_receivable, accounts_payable, deferred_revenue, ppe_net,
       other_assets, total_assets, total_liabilities, retained_earnings, paid_in_capital, total_equity, cfo, cfi,
       cff, net_change_in_cash, mau_na, arpu_na, fx_na, adsrev_na, mau_eu, arpu_eu, fx_eu, adsrev_eu, mau_apac,
       arpu_apac, fx_apac, adsrev_apac, mau_latam, arpu_latam, fx_latam, adsrev_latam, mau_row, arpu_row, fx_row,
       adsrev_row,
       total_assets - (total_liabilities + total_equity) AS balance_check
FROM equity
LEFT JOIN geos USING (entity_id, scenario, plan_month)
LEFT JOIN people USING (entity_id, scenario, plan_month)
