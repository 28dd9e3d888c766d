-- uses: usable_entries, income_statement, cash_rollforward, balance_sheet
WITH arrived AS (SELECT entity_id, count(*) AS copies, count(DISTINCT entry_id) AS n FROM ledger_entries GROUP BY ALL),
usable AS (SELECT entity_id, count(*) AS booked FROM usable_entries GROUP BY ALL),
closed AS (
    SELECT entity_id, count(*)::INTEGER AS months,
           sum(revenue) AS revenue, sum(operating_income) AS operating_income, sum(net_income) AS net_income,
           arg_max(cash, month_start) AS closing_cash,
           arg_max(total_assets, month_start) AS closing_assets,
           arg_max(total_equity, month_start) AS closing_equity,
           bool_and(abs(balance_check) < 1) AS ties
    FROM income_statement
    JOIN (SELECT * EXCLUDE (cash) FROM cash_rollforward) USING (entity_id, month_start)
    JOIN balance_sheet USING (entity_id, month_start)
    GROUP BY entity_id
)
SELECT entity_id,
       CASE WHEN booked IS NULL THEN 'no_entries'
            WHEN entity_id NOT IN (SELECT entity_id FROM entity_assumptions) THEN 'no_assumptions'
            ELSE 'closed' END AS status,
       coalesce(booked, 0) AS accepted, n - accepted AS rejected, copies - n AS repeated,
       closed.* EXCLUDE (entity_id)
FROM arrived LEFT JOIN usable USING (entity_id) LEFT JOIN closed USING (entity_id)
