-- uses: gold_publish
SELECT entity_id, scenario, quarter, count(*)::INTEGER AS months,
       coalesce(sum(ads_revenue), 0) AS ads_revenue,
       coalesce(sum(cloud_revenue), 0) AS cloud_revenue,
       coalesce(sum(new_geo_revenue), 0) AS new_geo_revenue,
       coalesce(sum(device_revenue), 0) AS device_revenue,
       coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(platform_revenue), 0) AS platform_revenue,
       coalesce(sum(frontier_revenue), 0) AS frontier_revenue,
       coalesce(sum(cogs), 0) AS cogs,
       coalesce(sum(gross_profit), 0) AS gross_profit,
       coalesce(sum(rnd_expense), 0) AS rnd_expense,
       coalesce(sum(snm_expense), 0) AS snm_expense,
       coalesce(sum(gna_expense), 0) AS gna_expense,
       coalesce(sum(opex), 0) AS opex,
       coalesce(sum(operating_income), 0) AS operating_income,
       coalesce(sum(sbc), 0) AS sbc,
       coalesce(sum(net_income), 0) AS net_income,
       coalesce(sum(platform_operating_income), 0) AS platform_operating_income,
       coalesce(sum(frontier_operating_income), 0) AS frontier_operating_income,
       coalesce(sum(depreciation), 0) AS depreciation,
       coalesce(sum(capex), 0) AS capex,
       coalesce(sum(marketing_spend), 0) AS marketing_spend,
       coalesce(sum(cfo), 0) AS cfo,
       coalesce(sum(cfi), 0) AS cfi,
       coalesce(sum(net_change_in_cash), 0) AS net_change_in_cash,
       arg_max(headcount_total, month_start) AS headcount_total,
       arg_max(cloud_customers, month_start) AS cloud_customers,
       arg_max(cloud_arpu_annual, month_start) AS cloud_arpu_annual,
       arg_max(total_mau_m, month_start) AS total_mau_m,
       arg_max(cash, month_start) AS cash,
       arg_max(total_assets, month_start) AS total_assets,
       arg_max(total_equity, month_start) AS total_equity,
       arg_max(deferred_revenue, month_start) AS deferred_revenue,
       arg_max(ppe_net, month_start) AS ppe_net
FROM gold_publish
GROUP BY ALL
