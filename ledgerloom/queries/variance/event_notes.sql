-- uses: gold_publish
SELECT entity_id, quarter,
       list_sort(coalesce(list(DISTINCT event_notes) FILTER (event_notes != ''), [])) AS notes,
       len(notes)::INTEGER AS note_count
FROM gold_publish
WHERE scenario = 'actual'
GROUP BY entity_id, quarter
