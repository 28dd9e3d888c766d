-- uses: gold_publish
WITH cells AS (
    SELECT entity_id, quarter, scenario, unnest(range(1, 9))::INTEGER AS line_order,
           unnest(['revenue', 'cogs', 'gross_profit', 'rnd_expense', 'snm_expense', 'gna_expense', 'operating_income',
                   'net_income']) AS line,
           unnest([revenue, cogs, gross_profit, rnd_expense, snm_expense, gna_expense, operating_income,
                   net_income]) AS amount
    FROM gold_publish
    WHERE scenario IN ('actual', 'base_plan')
),
sides AS (
    SELECT entity_id, quarter, line, line_order,
           coalesce(sum(amount) FILTER (scenario = 'base_plan'), 0) AS p,
           coalesce(sum(amount) FILTER (scenario = 'actual'), 0) AS a
    FROM cells
    GROUP BY ALL
)
SELECT entity_id, quarter, line, line_order,
       round_even(p * 100, 0) / 100 AS plan,
       round_even(a * 100, 0) / 100 AS actual,
       round_even((a - p) * 100, 0) / 100 AS variance,
       round_even((a - p) / nullif(p, 0) * 100, 0) / 100 AS variance_pct
FROM sides
