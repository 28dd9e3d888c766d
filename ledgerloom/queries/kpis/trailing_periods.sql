-- uses: quarter_figures
SELECT entity_id, scenario, quarter,
       (row_number() OVER (PARTITION BY entity_id, scenario ORDER BY quarter DESC))::INTEGER AS recency,
       recency <= 6 AS in_capital_view, revenue, operating_margin, fcf, rule_of_40, capex, sbc
FROM quarter_figures
QUALIFY recency <= 8
