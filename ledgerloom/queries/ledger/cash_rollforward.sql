-- uses: ledger_monthly, income_statement, depreciation_schedule, working_capital, policies
WITH RECURSIVE months AS MATERIALIZED (
    SELECT entity_id, month_start, row_number() OVER (PARTITION BY entity_id ORDER BY month_start) AS n,
           opening_cash, interest_rate, tax_rate, operating_income, d.capex,
           depreciation + sbc - receivable_change + payable_change + deferred_change AS non_cash
    FROM ledger_monthly
    JOIN income_statement USING (entity_id, month_start)
    JOIN depreciation_schedule d USING (entity_id, month_start)
    JOIN working_capital USING (entity_id, month_start)
    JOIN policies USING (entity_id)
),
openings AS (
    SELECT entity_id, n, opening_cash AS prior_cash FROM months WHERE n = 1
    UNION ALL
    SELECT entity_id, n + 1, prior_cash + non_cash - capex + pretax * if(pretax > 0, 1 - tax_rate, 1)
    FROM (SELECT *, operating_income + prior_cash * interest_rate / 12 AS pretax
          FROM openings JOIN months USING (entity_id, n))
)
SELECT entity_id, month_start,
       prior_cash * interest_rate / 12 AS interest_income,
       tax_rate * greatest(0, operating_income + interest_income) AS tax,
       operating_income + interest_income - tax AS net_income,
       net_income + non_cash AS cfo, -capex AS cfi, 0e0 AS cff, cfo + cfi + cff AS net_change_in_cash,
       prior_cash + net_change_in_cash AS cash
FROM months JOIN openings USING (entity_id, n)
