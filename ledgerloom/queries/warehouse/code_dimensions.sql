SELECT list_name AS dimension,
       (row_number() OVER (PARTITION BY list_name ORDER BY sort_order, code))::INTEGER AS member_key,
       code, group_name, NULL::VARCHAR AS description,
       CASE WHEN list_name = 'account' THEN 'PL' END AS statement,
       CASE WHEN list_name = 'account' THEN 1 END AS sign
FROM code_lists
UNION ALL
SELECT 'scenario', 1, 'base_plan', 'plan', 'Annual operating plan / budget', NULL, NULL
UNION ALL
SELECT 'scenario', 2, 'actual', 'actual', 'Reported actuals', NULL, NULL
UNION ALL
SELECT 'scenario', (2 + row_number() OVER (ORDER BY sort_order, scenario))::INTEGER,
       scenario, 'scenario', scenario_label, NULL, NULL
FROM scenario_library
