-- uses: plan_grid, customer_rollforward, adjustment_factors
SELECT entity_id, scenario, plan_month, cloud_customers,
       start_cloud_arpu * pow(1 + net_expansion, plan_month + 1) AS cloud_arpu_annual,
       CASE WHEN NOT product_launch THEN 1 WHEN venture_month >= 12 THEN 1.18e0
            ELSE 1 + 0.18e0 * venture_month / 12 END AS launch_factor,
       cloud_customers * cloud_arpu_annual / 12 * macro_index * coalesce(factor, 1) * launch_factor AS cloud_revenue
FROM plan_grid
JOIN customer_rollforward USING (entity_id, scenario, plan_month)
LEFT JOIN (FROM adjustment_factors WHERE kind = 'cloud_upside') USING (entity_id, plan_month)
