-- uses: quarter_figures
WITH audiences (audience, kpis) AS (VALUES
    ('CFO', ['revenue', 'operating_margin', 'fcf', 'fcf_margin', 'capex_pct_revenue', 'sbc_pct_revenue', 'rule_of_40',
             'revenue_per_head']),
    ('CEO', ['revenue', 'revenue_yoy', 'operating_income', 'rule_of_40', 'frontier_operating_income', 'nrr']),
    ('Board', ['revenue', 'revenue_yoy', 'operating_margin', 'net_margin', 'fcf', 'rule_of_40', 'frontier_drag_bps',
               'capex_pct_revenue']),
    ('Investor', ['revenue_yoy', 'operating_margin', 'fcf_margin', 'sbc_pct_revenue', 'rule_of_40', 'magic_number',
                  'nrr']),
    ('Department', ['rnd_pct_revenue', 'snm_pct_revenue', 'revenue_per_head', 'headcount_total'])
),
listed AS (SELECT audience, unnest(kpis) AS kpi, generate_subscripts(kpis, 1)::INTEGER AS position FROM audiences)
SELECT entity_id, scenario, quarter, audience, kpi, position, value
FROM quarter_figures UNPIVOT INCLUDE NULLS (value FOR kpi IN (COLUMNS(* EXCLUDE (entity_id, scenario, quarter))))
JOIN listed USING (kpi)
