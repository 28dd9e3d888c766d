-- Each adjustment that can be applied, once.
SELECT DISTINCT * REPLACE (if(kind = 'cloud_upside', 'all', member_code) AS member_code)
FROM plan_adjustments
WHERE plan_month BETWEEN 0 AND 35 AND magnitude IS NOT NULL
  AND (kind = 'cloud_upside'
       OR kind IN ('demand_miss', 'fx_shock') AND member_code IN ('na', 'eu', 'apac', 'latam', 'row')
       OR kind = 'hiring_overrun'
          AND member_code IN ('engineering', 'research', 'sales_marketing', 'g_and_a', 'operations'))
