-- uses: ledger_monthly, cash_rollforward, depreciation_schedule, working_capital, policies
WITH months AS (
    SELECT *, month_start = min(month_start) OVER (PARTITION BY entity_id) AS is_first,
           cash + accounts_receivable + ppe_net + other_assets AS total_assets,
           accounts_payable + deferred_revenue AS total_liabilities
    FROM ledger_monthly
    JOIN cash_rollforward USING (entity_id, month_start)
    JOIN depreciation_schedule USING (entity_id, month_start)
    JOIN working_capital USING (entity_id, month_start)
    JOIN policies USING (entity_id)
)
SELECT entity_id, month_start, cash, accounts_receivable, accounts_payable, deferred_revenue, ppe_net, other_assets,
       total_assets, total_liabilities,
       sum(if(is_first, 0.4 * (total_assets - total_liabilities), net_income)) OVER entity AS retained_earnings,
       sum(if(is_first, 0.6 * (total_assets - total_liabilities), sbc)) OVER entity AS paid_in_capital,
       retained_earnings + paid_in_capital AS total_equity,
       total_assets - (total_liabilities + total_equity) AS balance_check
FROM months
WINDOW entity AS (PARTITION BY entity_id ORDER BY month_start)
