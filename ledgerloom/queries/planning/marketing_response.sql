-- uses: plan_grid
SELECT entity_id, scenario, plan_month,
       start_marketing * pow(1 + marketing_growth, plan_month) * marketing_spend_mult AS marketing_spend,
       1 + response_alpha * ln(1 + marketing_spend / reference_spend) AS response,
       base_adds * response * macro_index AS gross_logo_adds
FROM plan_grid
