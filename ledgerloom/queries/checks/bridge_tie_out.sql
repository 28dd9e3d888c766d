-- uses: bridge_totals
WITH gaps AS (SELECT *, unnest(['revenue', 'pay']) AS bridge, unnest([ads_gap, pay_gap]) AS gap FROM bridge_totals)
SELECT entity_id, bridge, count(*)::INTEGER AS quarters, (count(*) FILTER (gap >= 1))::INTEGER AS quarters_off,
       max(gap) AS worst_gap, min(quarter) FILTER (gap >= 1) AS first_quarter_off, max(gap) < 1 AS passed
FROM gaps
GROUP BY ALL
