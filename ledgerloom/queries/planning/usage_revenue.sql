-- uses: plan_grid, adjustment_factors
WITH factors AS (
    SELECT entity_id, plan_month, member_code AS geo,
           max(factor) FILTER (kind = 'demand_miss') AS demand, max(factor) FILTER (kind = 'fx_shock') AS currency
    FROM adjustment_factors
    GROUP BY ALL
)
SELECT entity_id, scenario, plan_month, geo,
       start_mau * pow(1 + mau_growth, (plan_month + 1) / 12) AS mau,
       start_arpu * product(pow(1 + arpu_growth + arpu_shock, 1 / 12)) OVER so_far
           * coalesce(demand, 1) * season * macro_index AS arpu,
       fx_base * coalesce(currency, 1) AS fx,
       mau * 1e6 * arpu * fx / 12 AS adsrev
FROM plan_grid JOIN geo_assumptions USING (entity_id) LEFT JOIN factors USING (entity_id, plan_month, geo)
WINDOW so_far AS (PARTITION BY entity_id, scenario, geo ORDER BY plan_month)
