-- uses: plan_grid
SELECT entity_id, scenario, plan_month,
       CASE WHEN new_geo THEN least(1, venture_month / new_geo_ramp_months) ELSE 0 END AS ramp,
       95 * ramp AS new_geo_mau,
       new_geo_mau * 1e6 * 2.4 * season / 12 AS new_geo_revenue
FROM plan_grid
