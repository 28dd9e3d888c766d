-- uses: quarterly_rollup
SELECT * FROM quarterly_rollup WHERE scenario IN ('actual', 'base_plan')
