-- uses: gold_publish
-- Every account's cell of every current row, nulls included.
SELECT entity_id, scenario, month_start, quarter, account, amount
FROM gold_publish UNPIVOT INCLUDE NULLS (amount FOR account IN (
    COLUMNS(* EXCLUDE (submission_id, entity_id, scenario, month_start, loaded_at, run_mode, event_notes, quarter))))
WHERE account IN (SELECT code FROM code_lists WHERE list_name = 'account')
