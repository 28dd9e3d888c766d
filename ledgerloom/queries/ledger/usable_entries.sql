-- Each entry that can be booked, once.
SELECT DISTINCT *, lower(regexp_replace(account_code, '^ +| +$', '', 'g')) AS account,
       date_trunc('month', posting_date)::DATE AS month_start
FROM ledger_entries
WHERE posting_date IS NOT NULL AND amount IS NOT NULL
  AND account IN ('ads_revenue', 'cloud_revenue', 'new_geo_revenue', 'device_revenue', 'infra_cost', 'content_cost',
                  'device_cost', 'cash_comp', 'sbc', 'marketing_spend', 'capex')
