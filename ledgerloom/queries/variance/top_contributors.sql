-- uses: revenue_bridge
SELECT entity_id, quarter,
       first(geo ORDER BY variance DESC, declared) AS best_geo, max(variance) AS best_variance,
       first(geo ORDER BY variance, declared) AS worst_geo, min(variance) AS worst_variance
FROM (SELECT *, list_position(['na', 'eu', 'apac', 'latam', 'row'], geo) AS declared FROM revenue_bridge)
GROUP BY ALL
