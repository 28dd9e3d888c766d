-- uses: revenue_bridge, comp_bridge
WITH bridged AS (
    SELECT 'revenue' AS bridge, 'geo' AS list_name, * RENAME (geo AS code) FROM revenue_bridge
    UNION ALL BY NAME
    SELECT 'pay' AS bridge, 'function' AS list_name, * RENAME (function_code AS code) FROM comp_bridge
),
nodes AS (
    SELECT *, unnest(['member', 'group', 'total']) AS level, unnest([code, coalesce(group_name, ''), 'all']) AS node
    FROM bridged JOIN code_lists USING (list_name, code)
)
SELECT bridge, quarter, level, node, count(DISTINCT entity_id) AS entities,
       sum(plan) AS plan, sum(actual) AS actual, sum(variance) AS variance,
       sum(volume_effect) AS volume_effect, sum(price_effect) AS price_effect, sum(fx_effect) AS fx_effect,
       sum(headcount_effect) AS headcount_effect, sum(rate_effect) AS rate_effect, sum(residual) AS residual
FROM nodes
GROUP BY bridge, quarter, level, node
