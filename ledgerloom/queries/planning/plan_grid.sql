-- uses: expand_scenarios, month_spine
-- Every entity, scenario and planning month, with all assumptions and knobs.
SELECT *, plan_month AS venture_month
FROM entity_assumptions JOIN expand_scenarios USING (entity_id) JOIN month_spine USING (entity_id)
