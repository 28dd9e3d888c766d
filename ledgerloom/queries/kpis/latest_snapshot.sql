-- uses: quarter_figures
SELECT entity_id, scenario, quarter, revenue, cash, headcount_total, platform_operating_income,
       frontier_operating_income, revenue_yoy, operating_margin, fcf_margin, rule_of_40, revenue_per_head,
       capex_pct_revenue, sbc_pct_revenue, nrr, magic_number
FROM quarter_figures
QUALIFY quarter = max(quarter) OVER (PARTITION BY entity_id, scenario)
