-- uses: quarterly_rollup
WITH numbered AS (SELECT *, quarter[1:4]::INTEGER * 4 + quarter[7]::INTEGER AS n FROM quarterly_rollup)
SELECT q.entity_id, q.scenario, q.quarter,
       q.gross_profit / nullif(q.revenue, 0) AS gross_margin,
       q.operating_income / nullif(q.revenue, 0) AS operating_margin,
       q.net_income / nullif(q.revenue, 0) AS net_margin,
       q.cfo + q.cfi AS fcf,
       fcf / nullif(q.revenue, 0) AS fcf_margin,
       q.revenue / nullif(y.revenue, 0) - 1 AS revenue_yoy,
       q.revenue / nullif(p.revenue, 0) - 1 AS revenue_qoq,
       100 * (revenue_yoy + fcf_margin) AS rule_of_40,
       q.sbc / nullif(q.revenue, 0) AS sbc_pct_revenue,
       q.rnd_expense / nullif(q.revenue, 0) AS rnd_pct_revenue,
       q.snm_expense / nullif(q.revenue, 0) AS snm_pct_revenue,
       q.capex / nullif(q.revenue, 0) AS capex_pct_revenue,
       4 * q.revenue / nullif(q.headcount_total, 0) AS revenue_per_head,
       q.cloud_arpu_annual / nullif(y.cloud_arpu_annual, 0) AS nrr,
       q.cloud_customers - p.cloud_customers AS new_cloud_customers,
       CASE WHEN new_cloud_customers IS NOT NULL THEN q.snm_expense / greatest(new_cloud_customers, 1) END AS cac,
       4 * (q.cloud_revenue - p.cloud_revenue) / nullif(p.snm_expense, 0) AS magic_number,
       -10000 * q.frontier_operating_income / nullif(q.revenue, 0) AS frontier_drag_bps
FROM numbered q
LEFT JOIN numbered p ON p.entity_id = q.entity_id AND p.scenario = q.scenario AND p.n = q.n - 1
LEFT JOIN numbered y ON y.entity_id = q.entity_id AND y.scenario = q.scenario AND y.n = q.n - 4
