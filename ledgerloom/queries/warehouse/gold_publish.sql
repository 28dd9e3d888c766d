SELECT *, year(month_start) || '-Q' || quarter(month_start) AS quarter
FROM monthly_financials
QUALIFY row_number() OVER (PARTITION BY entity_id, scenario, month_start ORDER BY submission_id DESC) = 1
