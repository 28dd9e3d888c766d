-- uses: plan_grid, marketing_response
WITH RECURSIVE months AS MATERIALIZED (
    SELECT entity_id, scenario, plan_month, start_customers, base_churn + churn_add AS churn_rate, gross_logo_adds
    FROM plan_grid JOIN marketing_response USING (entity_id, scenario, plan_month)
),
openings AS (
    SELECT entity_id, scenario, plan_month, start_customers AS opening_customers FROM months WHERE plan_month = 0
    UNION ALL
    SELECT entity_id, scenario, plan_month + 1, opening_customers * (1 - churn_rate) + gross_logo_adds
    FROM openings JOIN months USING (entity_id, scenario, plan_month)
)
SELECT entity_id, scenario, plan_month, churn_rate, opening_customers, opening_customers * churn_rate AS churned,
       gross_logo_adds, opening_customers - churned + gross_logo_adds AS cloud_customers
FROM months JOIN openings USING (entity_id, scenario, plan_month)
