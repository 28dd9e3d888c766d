-- uses: quarterly_rollup
WITH grouped AS (
    SELECT scenario, quarter, quarter[1:4]::INTEGER * 4 + quarter[7]::INTEGER AS n, count(*) AS entities,
           sum(COLUMNS(* EXCLUDE (entity_id, scenario, quarter)))
    FROM quarterly_rollup
    WHERE scenario IN ('actual', 'base_plan')
    GROUP BY scenario, quarter
)
SELECT q.scenario, q.quarter, q.entities, q.revenue, q.operating_income, q.net_income, q.cash, q.headcount_total,
       q.gross_profit / nullif(q.revenue, 0) AS gross_margin,
       q.operating_income / nullif(q.revenue, 0) AS operating_margin,
       q.net_income / nullif(q.revenue, 0) AS net_margin,
       q.cfo + q.cfi AS fcf,
       fcf / nullif(q.revenue, 0) AS fcf_margin,
       q.revenue / nullif(y.revenue, 0) - 1 AS revenue_yoy,
       q.revenue / nullif(p.revenue, 0) - 1 AS revenue_qoq,
       100 * (revenue_yoy + fcf_margin) AS rule_of_40,
       q.capex / nullif(q.revenue, 0) AS capex_pct_revenue,
       4 * q.revenue / nullif(q.headcount_total, 0) AS revenue_per_head,
       -10000 * q.frontier_operating_income / nullif(q.revenue, 0) AS frontier_drag_bps
FROM grouped q
LEFT JOIN grouped p ON p.scenario = q.scenario AND p.n = q.n - 1
LEFT JOIN grouped y ON y.scenario = q.scenario AND y.n = q.n - 4
