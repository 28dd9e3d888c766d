-- uses: gold_publish
WITH latest AS (
    SELECT *, year(month_start)::INTEGER AS year
    FROM gold_publish
    QUALIFY year = max(year) OVER (PARTITION BY entity_id)
),
years AS (
    SELECT entity_id, scenario, year,
           coalesce(sum(revenue), 0) AS revenue,
           coalesce(sum(operating_income), 0) AS operating_income,
           coalesce(sum(net_income), 0) AS net_income,
           coalesce(sum(frontier_operating_income), 0) AS frontier_operating_income,
           coalesce(sum(capex), 0) AS capex,
           last(headcount_total ORDER BY month_start) AS headcount_total
    FROM latest
    GROUP BY ALL
)
SELECT s.entity_id, s.scenario, s.year,
       b.revenue AS revenue_base,
       s.revenue AS revenue_scn,
       s.revenue - b.revenue AS revenue_delta,
       if(b.revenue = 0, 0, revenue_delta / b.revenue) AS revenue_delta_pct,
       b.operating_income AS operating_income_base,
       s.operating_income AS operating_income_scn,
       s.operating_income - b.operating_income AS operating_income_delta,
       if(b.operating_income = 0, 0, operating_income_delta / b.operating_income) AS operating_income_delta_pct,
       b.net_income AS net_income_base,
       s.net_income AS net_income_scn,
       s.net_income - b.net_income AS net_income_delta,
       if(b.net_income = 0, 0, net_income_delta / b.net_income) AS net_income_delta_pct,
       b.frontier_operating_income AS frontier_operating_income_base,
       s.frontier_operating_income AS frontier_operating_income_scn,
       s.frontier_operating_income - b.frontier_operating_income AS frontier_operating_income_delta,
       if(b.frontier_operating_income = 0, 0, frontier_operating_income_delta / b.frontier_operating_income)
           AS frontier_operating_income_delta_pct,
       b.capex AS capex_base,
       s.capex AS capex_scn,
       s.capex - b.capex AS capex_delta,
       if(b.capex = 0, 0, capex_delta / b.capex) AS capex_delta_pct,
       b.headcount_total AS headcount_total_base,
       s.headcount_total AS headcount_total_scn,
       s.headcount_total - b.headcount_total AS headcount_total_delta,
       if(b.headcount_total = 0, 0, headcount_total_delta / b.headcount_total) AS headcount_total_delta_pct,
       b.operating_income / nullif(b.revenue, 0) AS op_margin_base,
       s.operating_income / nullif(s.revenue, 0) AS op_margin_scn
FROM years s JOIN years b ON b.entity_id = s.entity_id AND b.scenario = 'base_plan'
WHERE s.scenario NOT IN ('actual', 'base_plan')
