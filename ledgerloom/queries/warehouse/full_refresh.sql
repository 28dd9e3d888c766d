-- uses: warehouse_rows, gold_publish, month_spine
WITH reported AS (SELECT DISTINCT entity_id, quarter FROM gold_publish WHERE scenario = 'actual'),
planned AS (
    SELECT entity_id, quarter FROM gold_publish WHERE scenario = 'base_plan'
    UNION
    SELECT entity_id, quarter FROM month_spine
),
reviewed AS (FROM reported INTERSECT FROM planned)
SELECT table_name AS output_name, 'warehouse' AS stage, count(*) AS row_count,
       nullif(count(DISTINCT entity_id), 0) AS entities
FROM warehouse_rows
GROUP BY table_name
UNION ALL SELECT 'qbr', 'reports', count(*), count(DISTINCT entity_id) FROM reviewed
UNION ALL SELECT 'board', 'reports', count(*), count(DISTINCT entity_id) FROM reviewed
UNION ALL SELECT 'earnings', 'reports', count(*), count(DISTINCT entity_id) FROM reported
