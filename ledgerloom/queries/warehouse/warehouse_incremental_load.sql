-- uses: warehouse_build, three_statement_plan, code_dimensions
WITH versions AS (
    SELECT *, unnest(if(loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00', ['before', 'after'], ['after'])) AS side
    FROM monthly_financials
    UNION ALL BY NAME
    SELECT *, unnest(['before', 'after']) AS side FROM three_statement_plan
),
golds AS MATERIALIZED (
    SELECT * EXCLUDE (loaded_at, run_mode, event_notes) FROM versions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY side, entity_id, scenario, month_start ORDER BY submission_id DESC NULLS LAST)
),
loaded AS (SELECT * FROM golds SEMI JOIN code_dimensions ON dimension = 'scenario' AND code = scenario),
keys AS (
    SELECT unnest(['gold_monthly', 'staging_csv']) AS table_name, entity_id, scenario, month_start, '' AS member,
           side, submission_id
    FROM golds
    UNION
    SELECT unnest(['fact_balance_sheet', 'fact_cash_flow', 'fact_drivers']), entity_id, scenario, month_start, '',
           side, submission_id
    FROM loaded
    UNION
    SELECT CASE list_name WHEN 'account' THEN 'fact_pl' WHEN 'geo' THEN 'fact_revenue' ELSE 'fact_headcount' END,
           entity_id, scenario, month_start, code, side, submission_id
    FROM loaded UNPIVOT (amount FOR measure IN (
        COLUMNS(* EXCLUDE (submission_id, entity_id, scenario, month_start, side))))
    JOIN code_lists ON code = regexp_replace(measure, '^(mau|arpu|fx|adsrev|hc|comp)_', '')
    UNION
    SELECT 'dim_date', NULL, NULL, month_start, '', side, NULL FROM golds
),
fates AS (
    SELECT table_name,
           CASE WHEN count(*) = 1 THEN if(max(side) = 'after', 'inserted', 'deleted')
                WHEN max(submission_id) FILTER (side = 'before') IS DISTINCT FROM max(submission_id) THEN 'replaced'
           END AS fate
    FROM keys
    GROUP BY table_name, entity_id, scenario, month_start, member
)
SELECT table_name, count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate = 'replaced') AS replaced,
       count(*) FILTER (fate = 'deleted') AS deleted, row_count, control_total
FROM warehouse_build LEFT JOIN fates USING (table_name)
GROUP BY table_name, row_count, control_total
