-- uses: month_spine
SELECT entity_id, plan_month,
       start_units * pow(1 + unit_growth, plan_month + 1) AS device_units,
       start_unit_cost * pow(1 - unit_cost_decline, plan_month + 1) AS unit_cost,
       device_units * unit_price AS device_revenue,
       device_units * unit_cost AS device_cost,
       (device_revenue - device_cost) / nullif(device_revenue, 0) AS device_margin
FROM entity_assumptions JOIN month_spine USING (entity_id)
