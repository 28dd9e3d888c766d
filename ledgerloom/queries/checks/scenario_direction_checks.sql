-- uses: scenario_compare
SELECT entity_id, scenario, 'freeze' AS rule,
       operating_income_delta, headcount_total_delta, operating_income_delta_pct, revenue_delta_pct,
       (operating_income_delta > 0 AND headcount_total_delta < 0) IS TRUE AS passed
FROM scenario_compare JOIN scenario_library USING (scenario)
WHERE headcount_freeze
UNION ALL
SELECT entity_id, scenario, 'downturn',
       operating_income_delta, headcount_total_delta, operating_income_delta_pct, revenue_delta_pct,
       (operating_income_delta_pct < revenue_delta_pct AND revenue_delta_pct < 0) IS TRUE
FROM scenario_compare JOIN scenario_library USING (scenario)
WHERE macro_index < 1
