-- uses: ledger_monthly, income_statement, policies
SELECT entity_id, month_start,
       revenue * dso_days / 30.4 AS accounts_receivable,
       (infra_cost + content_cost + device_cost + cash_comp + marketing_spend) * dpo_days / 30.4 AS accounts_payable,
       cloud_revenue * deferred_pct * 3 AS deferred_revenue,
       accounts_receivable - lag(accounts_receivable, 1, 0) OVER entity AS receivable_change,
       accounts_payable - lag(accounts_payable, 1, 0) OVER entity AS payable_change,
       deferred_revenue - lag(deferred_revenue, 1, 0) OVER entity AS deferred_change
FROM ledger_monthly
JOIN income_statement USING (entity_id, month_start)
JOIN policies USING (entity_id)
WINDOW entity AS (PARTITION BY entity_id ORDER BY month_start)
