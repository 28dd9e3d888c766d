-- uses: function_months, code_dimensions
SELECT entity_id, strftime(month_start, '%Y%m%d')::INTEGER AS date_key, s.member_key AS scenario_key,
       f.member_key AS function_key, hc AS headcount, comp AS cash_comp, comp * sbc_rate AS sbc
FROM function_months
LEFT JOIN function_assumptions USING (entity_id, function_code)
JOIN code_dimensions s ON s.dimension = 'scenario' AND s.code = scenario
JOIN code_dimensions f ON f.dimension = 'function' AND f.code = function_code
WHERE coalesce(hc, comp) IS NOT NULL
