-- uses: income_statement, segment_income, cash_rollforward, balance_sheet, allocation_journal
WITH leftovers AS (
    SELECT entity_id, month_start, sum(amount) AS leftover
    FROM allocation_journal
    WHERE pl_line = 'unallocated'
    GROUP BY ALL
)
SELECT * EXCLUDE (balance_sheet.cash, leftover), coalesce(leftover, 0) AS unallocated
FROM income_statement
JOIN segment_income USING (entity_id, month_start)
JOIN cash_rollforward USING (entity_id, month_start)
JOIN balance_sheet USING (entity_id, month_start)
LEFT JOIN leftovers USING (entity_id, month_start)
