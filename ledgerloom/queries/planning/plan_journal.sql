-- uses: projected_income, headcount_plan, policy_weights
WITH months AS (
    SELECT *, year(month_start) || '-Q' || quarter(month_start) AS label FROM projected_income
),
costs AS (
    SELECT entity_id, scenario, label, unnest([
        {pool: 'depreciation', cost: depreciation}, ('sbc', sbc), ('marketing_spend', marketing_spend),
        ('infra_cost', infra_cost), ('content_cost', content_cost), ('device_cost', device_cost)], recursive := true)
    FROM months
    UNION ALL
    SELECT entity_id, scenario, label, 'pay:' || function_code, cash_comp
    FROM headcount_plan JOIN months USING (entity_id, scenario, plan_month)
),
pools AS (SELECT entity_id, scenario, label AS quarter, pool, sum(cost) AS pool_amount FROM costs GROUP BY ALL),
weights AS (SELECT *, sum(weight) OVER (PARTITION BY entity_id, pool) AS weight_total FROM policy_weights)
SELECT entity_id, scenario, quarter, pool, pl_line, pool_amount, weight, weight_total, pool_amount * weight AS amount
FROM pools JOIN weights USING (entity_id, pool)
WHERE weight != 0
