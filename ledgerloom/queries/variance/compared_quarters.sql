-- uses: gold_publish
-- The quarters that have both actuals and a plan.
SELECT entity_id, quarter FROM gold_publish WHERE scenario = 'actual'
INTERSECT
SELECT entity_id, quarter FROM gold_publish WHERE scenario = 'base_plan'
