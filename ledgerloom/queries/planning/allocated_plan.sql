-- uses: three_statement_plan
-- With the entities' own policies as weights, nothing is left over and the statements are those of the plain plan.
SELECT entity_id, scenario, month_start, revenue, cogs, gross_profit, rnd_expense, snm_expense, gna_expense, opex,
       operating_income, platform_revenue, frontier_revenue, platform_operating_income, frontier_operating_income,
       interest_income, tax, net_income, cfo, cfi, cff, net_change_in_cash, cash, accounts_receivable,
       accounts_payable, deferred_revenue, ppe_net, other_assets, total_assets, total_liabilities, retained_earnings,
       paid_in_capital, total_equity, balance_check, 0e0 AS unallocated
FROM three_statement_plan
