-- uses: account_cells, code_dimensions
SELECT entity_id, strftime(month_start, '%Y%m%d')::INTEGER AS date_key, s.member_key AS scenario_key,
       a.member_key AS account_key, g.member_key AS segment_key, amount
FROM account_cells
JOIN code_dimensions s ON s.dimension = 'scenario' AND s.code = scenario
JOIN code_dimensions a ON a.dimension = 'account' AND a.code = account
LEFT JOIN code_dimensions g ON g.dimension = 'segment' AND g.code || '_operating_income' = account
WHERE amount IS NOT NULL
