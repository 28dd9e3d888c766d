-- uses: holdout_split, rule_origins
WITH trials AS (
    SELECT entity_id, revenue,
           unnest(['last', 'same_month', 'drift']) AS member,
           unnest([level,
                   list_filter(seen, lambda m: m.month = month(month_start))[-1].revenue,
                   level + slope * date_diff('month', origin, month_start)]) AS prediction
    FROM rule_origins o JOIN holdout_split USING (entity_id)
    WHERE is_holdout AND o.position = o.history_months - 6 AND o.position >= 2
),
scores AS (
    SELECT entity_id, member, sum(abs(revenue - prediction) ORDER BY revenue) / sum(abs(revenue)) AS wape,
           stddev_pop(revenue - prediction) AS residual_sd
    FROM trials
    GROUP BY ALL
    HAVING count(prediction) = 6 AND sum(abs(revenue)) > 0
)
SELECT entity_id, member, wape,
       1 / (wape + 1e-6) / sum(1 / (wape + 1e-6)) OVER (PARTITION BY entity_id) AS weight, residual_sd,
       row_number() OVER (
           PARTITION BY entity_id ORDER BY wape, list_position(['last', 'same_month', 'drift'], member)) = 1 AS is_best
FROM scores
