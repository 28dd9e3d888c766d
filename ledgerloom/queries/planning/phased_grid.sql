-- uses: expand_scenarios, month_spine
-- Like plan_grid, but what-ifs hold only in months 6 to 17. Launches and new markets start with them, and go on.
SELECT * EXCLUDE (holds) REPLACE (
           if(holds, macro_index, 1) AS macro_index,
           if(holds, marketing_spend_mult, 1) AS marketing_spend_mult,
           if(holds, capex_mult, 1) AS capex_mult,
           if(holds, arpu_shock, 0) AS arpu_shock,
           if(holds, churn_add, 0) AS churn_add,
           holds AND headcount_freeze AS headcount_freeze,
           if(holds, mult_engineering, 1) AS mult_engineering,
           if(holds, mult_research, 1) AS mult_research,
           if(holds, mult_sales_marketing, 1) AS mult_sales_marketing,
           if(holds, mult_g_and_a, 1) AS mult_g_and_a,
           if(holds, mult_operations, 1) AS mult_operations),
       greatest(plan_month - 6, 0) AS venture_month
FROM (SELECT *, plan_month BETWEEN 6 AND 17 AS holds
      FROM entity_assumptions JOIN expand_scenarios USING (entity_id) JOIN month_spine USING (entity_id))
