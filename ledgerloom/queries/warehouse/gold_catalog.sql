-- uses: gold_publish
SELECT entity_id,
       count(DISTINCT scenario)::INTEGER AS scenarios_loaded,
       count(DISTINCT month_start)::INTEGER AS months,
       list_sort(list(DISTINCT scenario)) AS scenarios,
       list_sort(list(DISTINCT quarter)) AS quarters
FROM gold_publish
GROUP BY entity_id
