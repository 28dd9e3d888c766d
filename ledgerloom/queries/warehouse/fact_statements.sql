-- uses: gold_publish, code_dimensions
SELECT entity_id, strftime(month_start, '%Y%m%d')::INTEGER AS date_key, s.member_key AS scenario_key,
       cash, accounts_receivable, accounts_payable, deferred_revenue, ppe_net, other_assets, total_assets,
       total_liabilities, retained_earnings, paid_in_capital, total_equity,
       total_assets - (total_liabilities + total_equity) AS balance_check,
       cfo, cfi, cff, net_change_in_cash, depreciation, sbc, capex,
       total_mau_m, cloud_customers, cloud_arpu_annual, device_units, marketing_spend, gross_logo_adds, churn_rate,
       compute_units, infra_unit_cost
FROM gold_publish
JOIN code_dimensions s ON s.dimension = 'scenario' AND s.code = scenario
