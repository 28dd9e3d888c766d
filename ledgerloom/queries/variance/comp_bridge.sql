-- uses: function_months, compared_quarters
WITH sides AS (
    SELECT entity_id, quarter, function_code,
           coalesce(sum(comp) FILTER (scenario = 'base_plan'), 0) AS plan,
           coalesce(sum(comp) FILTER (scenario = 'actual'), 0) AS actual,
           avg(hc ORDER BY month_start) FILTER (scenario = 'actual') AS ha,
           avg(hc ORDER BY month_start) FILTER (scenario = 'base_plan') AS hp
    FROM function_months JOIN compared_quarters USING (entity_id, quarter)
    WHERE scenario IN ('actual', 'base_plan')
    GROUP BY ALL
    HAVING count(comp) > 0
),
moves AS (
    SELECT *, actual / greatest(ha, 1) AS ra, plan / greatest(hp, 1) AS rp,
           (ha - hp) * rp AS heads, ha * (ra - rp) AS rate,
           (actual - plan) / nullif(heads + rate + 1e-9, 0) AS scale
    FROM sides
)
SELECT entity_id, quarter, function_code, plan, actual, actual - plan AS variance,
       coalesce(heads * scale, 0) AS headcount_effect,
       coalesce(rate * scale, 0) AS rate_effect,
       round_even(variance - (headcount_effect + rate_effect), 0) AS residual
FROM moves
