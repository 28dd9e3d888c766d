-- uses: account_cells, code_dimensions
WITH by_period AS (
    SELECT *, strftime(month_start, '%Y-%m') AS period, 'month' AS period_type FROM account_cells
    UNION ALL
    SELECT *, quarter, 'quarter' FROM account_cells
    UNION ALL
    SELECT *, strftime(month_start, '%Y'), 'year' FROM account_cells
)
SELECT scenario, account, period, period_type, s.group_name AS scenario_type, a.group_name AS line_group,
       CASE account WHEN 'platform_operating_income' THEN 'platform'
                    WHEN 'frontier_operating_income' THEN 'frontier' END AS segment,
       sum(amount) AS amount, count(DISTINCT entity_id) AS entities
FROM by_period
JOIN code_dimensions s ON s.dimension = 'scenario' AND s.code = scenario
JOIN code_dimensions a ON a.dimension = 'account' AND a.code = account
WHERE amount IS NOT NULL
GROUP BY ALL
