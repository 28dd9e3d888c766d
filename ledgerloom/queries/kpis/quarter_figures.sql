-- uses: quarterly_rollup, kpi_suite
-- Sums, stocks and KPIs together.
SELECT * FROM quarterly_rollup JOIN kpi_suite USING (entity_id, scenario, quarter)
