-- uses: usable_entries, policies, depreciation_schedule, policy_weights
WITH pools AS (
    SELECT entity_id, month_start, if(account = 'cash_comp', 'pay:' || coalesce(function_code, ''), account) AS pool,
           sum(amount)::DOUBLE AS pool_amount
    FROM usable_entries SEMI JOIN policies USING (entity_id)
    WHERE account IN ('infra_cost', 'content_cost', 'device_cost', 'sbc', 'marketing_spend', 'cash_comp')
    GROUP BY ALL
    UNION ALL
    SELECT entity_id, month_start, 'depreciation', depreciation FROM depreciation_schedule
),
weights AS (SELECT * FROM policy_weights),
totalled AS (
    SELECT *, coalesce((SELECT sum(weight) FROM weights w WHERE w.entity_id = p.entity_id AND w.pool = p.pool), 0)
        AS weight_total
    FROM pools p
)
SELECT entity_id, month_start, pool, pl_line, pool_amount, weight, weight_total, pool_amount * weight AS amount
FROM (
    SELECT * FROM totalled JOIN weights USING (entity_id, pool) WHERE weight != 0
    UNION ALL BY NAME
    SELECT *, 'unallocated' AS pl_line, 1 - weight_total AS weight FROM totalled WHERE abs(weight_total - 1) > 1e-9
)
