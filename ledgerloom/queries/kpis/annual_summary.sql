-- uses: gold_publish
SELECT *, operating_income / nullif(revenue, 0) AS operating_margin,
       CASE WHEN platform_operating_income > 0
            THEN -frontier_operating_income / platform_operating_income END AS frontier_burn_share
FROM (
    SELECT entity_id, scenario, year(month_start)::INTEGER AS year, count(*)::INTEGER AS months,
           coalesce(sum(revenue), 0) AS revenue,
           coalesce(sum(operating_income), 0) AS operating_income,
           coalesce(sum(net_income), 0) AS net_income,
           coalesce(sum(platform_operating_income), 0) AS platform_operating_income,
           coalesce(sum(frontier_operating_income), 0) AS frontier_operating_income
    FROM gold_publish
    GROUP BY ALL
)
