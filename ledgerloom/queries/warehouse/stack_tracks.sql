-- uses: gold_publish, three_statement_plan
SELECT entity_id, scenario, month_start, origin,
       CASE scenario WHEN 'base_plan' THEN 'Base Plan' WHEN 'actual' THEN 'Reported actuals'
            ELSE coalesce(scenario_label, scenario) END AS track_label,
       run_mode, revenue, operating_income, net_income, cash
FROM (SELECT *, 'submitted' AS origin FROM gold_publish
      UNION ALL BY NAME
      SELECT *, 'projected' AS origin FROM three_statement_plan)
LEFT JOIN scenario_library USING (scenario)
