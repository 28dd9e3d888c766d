-- uses: usage_revenue, subscription_revenue
WITH ads AS (
    SELECT entity_id, scenario, plan_month, sum(mau) AS users, sum(adsrev) AS earned FROM usage_revenue GROUP BY ALL
)
SELECT entity_id, scenario, plan_month,
       coalesce(users, 0) AS total_mau_m,
       coalesce(earned, 0) AS ads_revenue,
       1e6 * (total_mau_m * compute_per_user + cloud_revenue * compute_per_dollar) AS compute_units,
       start_infra_cost * pow(1 - infra_cost_decline, plan_month + 1) AS infra_unit_cost,
       compute_units * infra_unit_cost / 1e6 AS infra_cost,
       (ads_revenue + cloud_revenue) * content_pct AS content_cost
FROM subscription_revenue
JOIN entity_assumptions USING (entity_id)
LEFT JOIN ads USING (entity_id, scenario, plan_month)
