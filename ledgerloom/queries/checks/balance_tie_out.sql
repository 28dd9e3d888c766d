-- uses: gold_publish
SELECT entity_id, scenario, count(*)::INTEGER AS months, count(imbalance)::INTEGER AS months_checked,
       (count(*) FILTER (imbalance >= 1))::INTEGER AS months_off,
       max(imbalance) AS worst_imbalance,
       first(month_start ORDER BY imbalance DESC, month_start) FILTER (imbalance IS NOT NULL) AS worst_month,
       max(imbalance) < 1 AS passed
FROM (SELECT *, abs(total_assets - (total_liabilities + total_equity)) AS imbalance FROM gold_publish)
GROUP BY ALL
