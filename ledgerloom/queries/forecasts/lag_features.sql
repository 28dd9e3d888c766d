-- uses: gold_publish
WITH history AS (SELECT * FROM gold_publish WHERE scenario = 'actual' AND revenue IS NOT NULL)
SELECT m.entity_id, m.month_start, m.revenue,
       l1.revenue AS revenue_lag1, l2.revenue AS revenue_lag2, l3.revenue AS revenue_lag3, l12.revenue AS revenue_lag12,
       month(m.month_start)::INTEGER AS month, m.marketing_spend, m.total_mau_m, m.cloud_customers
FROM history m
JOIN history l1 ON l1.entity_id = m.entity_id AND l1.month_start = m.month_start - INTERVAL 1 MONTH
JOIN history l2 ON l2.entity_id = m.entity_id AND l2.month_start = m.month_start - INTERVAL 2 MONTH
JOIN history l3 ON l3.entity_id = m.entity_id AND l3.month_start = m.month_start - INTERVAL 3 MONTH
JOIN history l12 ON l12.entity_id = m.entity_id AND l12.month_start = m.month_start - INTERVAL 12 MONTH
WHERE m.marketing_spend + m.total_mau_m + m.cloud_customers IS NOT NULL
