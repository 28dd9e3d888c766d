-- uses: function_months
SELECT entity_id, scenario, quarter, function_code, arg_max(hc, month_start) AS headcount
FROM function_months
GROUP BY ALL
