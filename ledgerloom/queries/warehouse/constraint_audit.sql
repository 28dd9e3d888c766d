-- uses: gold_publish, account_cells
WITH entries AS (SELECT DISTINCT * FROM ledger_entries)
SELECT 'monthly_financials' AS table_name, 'repeated_row' AS rule,
       count(*) - count(DISTINCT submission_id) AS violations
FROM monthly_financials
UNION ALL
SELECT 'monthly_financials', 'repeated_key', count(DISTINCT submission_id) - (SELECT count(*) FROM gold_publish)
FROM monthly_financials
UNION ALL
SELECT 'monthly_financials', 'unknown_scenario', count(*)
FROM gold_publish ANTI JOIN scenario_library USING (scenario) WHERE scenario NOT IN ('actual', 'base_plan')
UNION ALL
SELECT 'monthly_financials', 'unknown_entity', count(*) FROM gold_publish ANTI JOIN entity_assumptions USING (entity_id)
UNION ALL
SELECT 'monthly_financials', 'null_amount', count(*) FROM account_cells WHERE amount IS NULL
UNION ALL
SELECT 'ledger_entries', 'repeated_row', count(*) - count(DISTINCT entry_id) FROM ledger_entries
UNION ALL
SELECT 'ledger_entries', 'unknown_entity', count(*) FROM entries ANTI JOIN entity_assumptions USING (entity_id)
UNION ALL
SELECT 'ledger_entries', 'null_date', count(*) FROM entries WHERE posting_date IS NULL
UNION ALL
SELECT 'ledger_entries', 'null_account', count(*) FROM entries WHERE account_code IS NULL
UNION ALL
SELECT 'ledger_entries', 'null_amount', count(*) FROM entries WHERE amount IS NULL
UNION ALL
SELECT 'ledger_entries', 'unknown_geo', count(geo)
FROM entries ANTI JOIN code_lists ON code = geo AND list_name = 'geo'
UNION ALL
SELECT 'ledger_entries', 'unknown_function', count(function_code)
FROM entries ANTI JOIN code_lists ON code = function_code AND list_name = 'function'
