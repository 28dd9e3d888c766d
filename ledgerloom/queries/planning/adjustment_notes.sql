-- uses: usable_adjustments, month_spine
SELECT entity_id, plan_month, month_start,
       string_agg(note, '; ' ORDER BY adjustment_id) AS event_notes, count(*)::INTEGER AS note_count,
       count(*) FILTER (adjustment_id IN (SELECT adjustment_id FROM usable_adjustments))::INTEGER AS applied_count
FROM (SELECT DISTINCT * FROM plan_adjustments WHERE plan_month BETWEEN 0 AND 35 AND note != '')
LEFT JOIN month_spine USING (entity_id, plan_month)
GROUP BY entity_id, plan_month, month_start
