-- uses: quarter_figures
-- Every quarterly figure in every style: a map from figure name to texts, per track and quarter.
WITH figures AS (
    FROM quarter_figures UNPIVOT INCLUDE NULLS (x FOR figure IN (COLUMNS(* EXCLUDE (entity_id, scenario, quarter))))
),
cleaned AS (SELECT *, if(abs(x) < 0.01, 0, x) AS dollars, if(abs(x) < 1e-12, 0, x) AS ratio FROM figures)
SELECT entity_id, scenario, quarter, map_from_entries(list((figure, {
    money: coalesce(if(abs(x) >= 1e9, format('${:.2f}B', x / 1e9), format('${:,.0f}M', dollars / 1e6)), '—'),
    card: coalesce(CASE WHEN abs(x) >= 1e9 THEN format('${:.2f}B', x / 1e9)
                        WHEN abs(x) >= 1e6 THEN format('${:.0f}M', x / 1e6)
                        ELSE format('${:,.0f}', dollars) END, '—'),
    percent: coalesce(format('{:.1f}%', 100 * ratio), '—'),
    signed: coalesce(format('{:+.1f}%', 100 * ratio), '—')
}))) AS shown
FROM cleaned
GROUP BY ALL
