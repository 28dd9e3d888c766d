WITH scenarios AS (
    FROM scenario_library UNION ALL BY NAME SELECT 'base_plan' AS scenario, 'Base Plan' AS scenario_label
),
pairs AS (SELECT entity_id, unnest((SELECT list(scenario) FROM scenarios)) AS scenario FROM entity_assumptions),
listed AS (SELECT scenario, unnest(headcount_growth_mult, recursive := true) FROM scenarios),
hiring AS (
    SELECT scenario,
           coalesce(max(factor) FILTER (function_code = 'engineering'), 1) AS mult_engineering,
           coalesce(max(factor) FILTER (function_code = 'research'), 1) AS mult_research,
           coalesce(max(factor) FILTER (function_code = 'sales_marketing'), 1) AS mult_sales_marketing,
           coalesce(max(factor) FILTER (function_code = 'g_and_a'), 1) AS mult_g_and_a,
           coalesce(max(factor) FILTER (function_code = 'operations'), 1) AS mult_operations
    FROM scenarios LEFT JOIN listed USING (scenario)
    GROUP BY scenario
)
SELECT entity_id, scenario, scenario_label,
       coalesce(macro_index, 1) AS macro_index,
       coalesce(marketing_spend_mult, 1) AS marketing_spend_mult,
       coalesce(capex_mult, 1) AS capex_mult,
       coalesce(arpu_shock, 0) AS arpu_shock,
       coalesce(churn_add, 0) AS churn_add,
       coalesce(headcount_freeze, false) AS headcount_freeze,
       coalesce(product_launch, false) AS product_launch,
       coalesce(new_geo, false) AS new_geo,
       coalesce(new_geo_ramp_months, 18) AS new_geo_ramp_months,
       hiring.* EXCLUDE (scenario)
FROM pairs JOIN scenarios USING (scenario) JOIN hiring USING (scenario)
