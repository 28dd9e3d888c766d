-- uses: three_statement_plan, month_spine
-- swaps: plan_grid for phased_grid
SELECT entity_id, own.scenario, plan_month, month_start, own.cloud_customers, own.headcount_total, own.marketing_spend,
       own.ads_revenue, own.cloud_revenue, own.new_geo_revenue, own.revenue, own.operating_income, own.net_income,
       own.capex, own.cfo, own.cash, own.total_assets, own.total_liabilities, own.total_equity,
       own.revenue - base.revenue AS revenue_delta,
       own.operating_income - base.operating_income AS operating_income_delta,
       own.cash - base.cash AS cash_delta
FROM three_statement_plan own
JOIN three_statement_plan base USING (entity_id, month_start)
JOIN month_spine USING (entity_id, month_start)
WHERE own.scenario != 'base_plan' AND base.scenario = 'base_plan'
