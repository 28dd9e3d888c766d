-- uses: three_statement_plan
SELECT entity_id, scenario, min(cash) AS lowest_cash,
       first(month_start ORDER BY cash, month_start) AS lowest_cash_month,
       last(cash ORDER BY month_start) AS closing_cash,
       min(month_start) FILTER (cash < 0) AS cash_out_month,
       date_diff('month', min(month_start), cash_out_month)::INTEGER AS runway_months,
       min(month_start) FILTER (frontier_operating_income < 0 AND operating_income < 0) AS first_unfunded_month
FROM three_statement_plan
GROUP BY entity_id, scenario
