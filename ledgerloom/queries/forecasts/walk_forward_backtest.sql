-- uses: holdout_split, rule_origins
WITH trials AS (
    SELECT entity_id, revenue, date_diff('month', origin, month_start)::INTEGER AS step,
           unnest(['last', 'same_month', 'drift']) AS member,
           unnest([level,
                   list_filter(seen, lambda m: m.month = month(month_start))[-1].revenue,
                   level + slope * date_diff('month', origin, month_start)]) AS prediction
    FROM rule_origins o JOIN holdout_split USING (entity_id)
    WHERE o.position >= 12 AND step BETWEEN 1 AND 6
)
SELECT entity_id, member, step, count(*)::INTEGER AS trials,
       sum(abs(revenue - prediction)) / nullif(sum(abs(revenue)), 0) AS wape
FROM trials
WHERE prediction IS NOT NULL
GROUP BY ALL
