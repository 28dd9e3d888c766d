-- uses: compared_quarters, revenue_bridge, comp_bridge
-- Both bridges summed over their members. Effects can be huge and cancel, so they are added in declared order.
WITH ads AS (
    SELECT entity_id, quarter,
           coalesce(sum(plan), 0) AS ads_plan,
           coalesce(sum(actual), 0) AS ads_actual,
           coalesce(sum(variance), 0) AS ads_variance,
           coalesce(sum(volume_effect ORDER BY declared), 0) AS volume_effect,
           coalesce(sum(price_effect ORDER BY declared), 0) AS price_effect,
           coalesce(sum(fx_effect ORDER BY declared), 0) AS fx_effect
    FROM (SELECT *, list_position(['na', 'eu', 'apac', 'latam', 'row'], geo) AS declared
          FROM compared_quarters LEFT JOIN revenue_bridge USING (entity_id, quarter))
    GROUP BY entity_id, quarter
),
pay AS (
    SELECT entity_id, quarter,
           coalesce(sum(variance), 0) AS pay_variance,
           coalesce(sum(headcount_effect ORDER BY declared), 0) AS headcount_effect,
           coalesce(sum(rate_effect ORDER BY declared), 0) AS rate_effect
    FROM (SELECT *, list_position(['engineering', 'research', 'sales_marketing', 'g_and_a', 'operations'],
                                  function_code) AS declared
          FROM compared_quarters LEFT JOIN comp_bridge USING (entity_id, quarter))
    GROUP BY entity_id, quarter
)
SELECT *, abs(ads_variance - (volume_effect + price_effect + fx_effect)) AS ads_gap,
       abs(pay_variance - (headcount_effect + rate_effect)) AS pay_gap
FROM ads JOIN pay USING (entity_id, quarter)
