-- uses: quarter_figures
SELECT entity_id, scenario, quarter, months, revenue, operating_income, cash, operating_margin, fcf_margin, revenue_yoy,
       rule_of_40
FROM quarter_figures
