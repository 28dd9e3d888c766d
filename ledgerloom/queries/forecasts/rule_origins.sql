-- uses: holdout_split
-- What the rule-based forecasts know in each history month: its value, the drift so far, and all months up to it.
SELECT entity_id, position, history_months, month_start AS origin, revenue AS level,
       (revenue - first(revenue) OVER so_far)
           / nullif(date_diff('month', first(month_start) OVER so_far, month_start), 0) AS slope,
       list({month: month(month_start), revenue: revenue}) OVER so_far AS seen
FROM holdout_split
WINDOW so_far AS (PARTITION BY entity_id ORDER BY month_start)
