-- uses: usable_entries, ledger_monthly, policies, depreciation_schedule
WITH shares AS (SELECT entity_id, function_code, unnest(allocation, recursive := true) FROM function_assumptions),
paid AS (
    SELECT entity_id, month_start, coalesce(pl_line, 'gna_expense') AS pl_line,
           sum(amount::DOUBLE * coalesce(fraction, 1)) AS amount
    FROM usable_entries LEFT JOIN shares USING (entity_id, function_code)
    WHERE account = 'cash_comp'
    GROUP BY ALL
),
pools AS (
    SELECT entity_id, month_start,
           unnest(['cogs', 'rnd_expense', 'snm_expense', 'gna_expense']) AS pl_line,
           depreciation * unnest([dep_cogs_share, (1 - dep_cogs_share) / 2, 0, (1 - dep_cogs_share) / 2])
               AS depreciation,
           sbc::DOUBLE * unnest([0, 0.45, 0.25, 0.30]) AS sbc,
           marketing_spend::DOUBLE * unnest([0, 0, 1, 0]) AS marketing
    FROM ledger_monthly JOIN depreciation_schedule USING (entity_id, month_start) JOIN policies USING (entity_id)
)
SELECT entity_id, month_start, pl_line, coalesce(amount, 0) AS pay, depreciation, sbc, marketing,
       pay + depreciation + sbc + marketing AS total
FROM pools LEFT JOIN paid USING (entity_id, month_start, pl_line)
