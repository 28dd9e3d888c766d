-- uses: three_statement_plan
WITH years AS (
    SELECT entity_id, scenario, year(month_start)::INTEGER AS year,
           sum(revenue) AS revenue,
           sum(cloud_revenue) AS cloud_revenue,
           sum(marketing_spend) AS marketing_spend,
           sum(operating_income) AS operating_income,
           sum(net_income) AS net_income,
           sum(cfo + cfi) AS fcf,
           max(cloud_customers) FILTER (month(month_start) = 12) AS cloud_customers,
           max(headcount_total) FILTER (month(month_start) = 12) AS headcount_total,
           max(cash) FILTER (month(month_start) = 12) AS cash
    FROM three_statement_plan
    GROUP BY ALL
)
SELECT entity_id, s.scenario, year,
       s.revenue - b.revenue AS revenue_delta,
       s.cloud_revenue - b.cloud_revenue AS cloud_revenue_delta,
       s.marketing_spend - b.marketing_spend AS marketing_spend_delta,
       s.operating_income - b.operating_income AS operating_income_delta,
       s.net_income - b.net_income AS net_income_delta,
       s.fcf - b.fcf AS fcf_delta,
       s.cloud_customers - b.cloud_customers AS cloud_customers_delta,
       s.headcount_total - b.headcount_total AS headcount_total_delta,
       s.cash - b.cash AS cash_delta
FROM years s JOIN years b USING (entity_id, year)
WHERE b.scenario = 'base_plan' AND s.scenario != 'base_plan'
