-- uses: usable_entries, gold_publish
WITH bookings AS (
    SELECT entity_id, year(posting_date) || '-Q' || quarter(posting_date) AS quarter, account,
           sum(amount)::DECIMAL(28, 2) AS booked
    FROM usable_entries
    WHERE account LIKE '%revenue' OR account IN ('marketing_spend', 'sbc', 'capex')
    GROUP BY ALL
),
plans AS (
    SELECT entity_id, quarter, account, sum(amount) AS plan
    FROM gold_publish UNPIVOT (amount FOR account IN (
        ads_revenue, cloud_revenue, new_geo_revenue, device_revenue, marketing_spend, sbc, capex))
    WHERE scenario = 'base_plan'
    GROUP BY ALL
)
SELECT *, booked::DOUBLE - plan AS variance, booked::DOUBLE / nullif(plan, 0) AS attainment
FROM bookings LEFT JOIN plans USING (entity_id, quarter, account)
