-- uses: gold_publish
WITH links AS (
    SELECT m.entity_id, m.scenario, m.month_start,
           unnest(['cash', 'retained_earnings', 'ppe_net']) AS link,
           unnest([m.cash - p.cash, m.retained_earnings - p.retained_earnings, m.ppe_net - p.ppe_net])
               AS reported_change,
           unnest([m.cfo + m.cfi + m.cff, m.net_income, m.capex - m.depreciation]) AS expected_change
    FROM gold_publish m
    JOIN gold_publish p
      ON p.entity_id = m.entity_id AND p.scenario = m.scenario AND p.month_start = m.month_start - INTERVAL 1 MONTH
)
SELECT *, reported_change - expected_change AS gap FROM links WHERE abs(gap) >= 1
