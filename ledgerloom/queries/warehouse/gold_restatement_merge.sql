-- uses: gold_publish
WITH starting AS (
    SELECT entity_id, scenario, month_start, max(submission_id) AS starting_id
    FROM monthly_financials
    WHERE loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    GROUP BY ALL
)
SELECT entity_id, scenario, month_start, submission_id,
       CASE WHEN starting_id IS NULL THEN 'inserted'
            WHEN submission_id > starting_id THEN 'updated'
            ELSE 'unchanged' END AS outcome,
       revenue, operating_income, net_income, cash
FROM gold_publish LEFT JOIN starting USING (entity_id, scenario, month_start)
