-- uses: ledger_monthly, income_statement, allocate_costs
WITH months AS (
    SELECT *, (device_revenue - device_cost)::DOUBLE - 0.15 * depreciation
                  - 0.45 * rnd_expense - 0.10 * snm_expense - 0.12 * gna_expense AS frontier
    FROM ledger_monthly
    JOIN income_statement USING (entity_id, month_start)
    JOIN allocate_costs USING (entity_id, month_start)
    WHERE pl_line = 'cogs'
)
SELECT entity_id, month_start,
       revenue - device_revenue AS platform_revenue, device_revenue::DOUBLE AS frontier_revenue,
       operating_income - frontier AS platform_operating_income, frontier AS frontier_operating_income
FROM months
