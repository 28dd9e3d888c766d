-- uses: ledger_monthly, policies
SELECT m.entity_id, m.month_start, m.capex::DOUBLE AS capex,
       sum(bought.capex::DOUBLE / life) AS depreciation,
       sum(bought.capex::DOUBLE * (life - 1 - date_diff('month', bought.month_start, m.month_start)) / life) AS ppe_net
FROM ledger_monthly m
JOIN policies USING (entity_id)
JOIN ledger_monthly bought USING (entity_id)
WHERE date_diff('month', bought.month_start, m.month_start) BETWEEN 0 AND life - 1
GROUP BY m.entity_id, m.month_start, m.capex
