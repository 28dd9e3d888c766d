-- uses: rule_origins, baseline_weights
WITH steps AS (
    SELECT *, (origin + to_months(step))::DATE AS month_start
    FROM (SELECT *, unnest(range(1, 7))::INTEGER AS step FROM rule_origins WHERE position = history_months)
),
predictions AS (
    SELECT entity_id, step, month_start,
           unnest(['last', 'same_month', 'drift']) AS member,
           unnest([level,
                   list_filter(seen, lambda m: m.month = month(month_start))[-1].revenue,
                   level + slope * date_diff('month', origin, month_start)]) AS prediction
    FROM steps
),
blended AS (
    SELECT entity_id, step, month_start, count(*)::INTEGER AS members,
           sum(weight * prediction) / sum(weight) AS forecast,
           stddev_pop(prediction) AS spread, max(residual_sd) FILTER (is_best) * sqrt(step) + spread AS width
    FROM (FROM predictions QUALIFY count(prediction) OVER (PARTITION BY entity_id, member) = 6)
    JOIN baseline_weights USING (entity_id, member)
    GROUP BY entity_id, step, month_start
)
SELECT * EXCLUDE (width),
       forecast - 1.28 * width AS lower_80, forecast + 1.28 * width AS upper_80,
       forecast - 1.96 * width AS lower_95, forecast + 1.96 * width AS upper_95
FROM blended
