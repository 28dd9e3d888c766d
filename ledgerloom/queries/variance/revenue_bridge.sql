-- uses: geo_months, compared_quarters
WITH sides AS (
    SELECT entity_id, quarter, geo,
           coalesce(sum(adsrev) FILTER (scenario = 'base_plan'), 0) AS plan,
           coalesce(sum(adsrev) FILTER (scenario = 'actual'), 0) AS actual,
           avg(mau ORDER BY month_start) FILTER (scenario = 'actual') AS va,
           avg(mau ORDER BY month_start) FILTER (scenario = 'base_plan') AS vp,
           avg(arpu ORDER BY month_start) FILTER (scenario = 'actual') AS pa,
           avg(arpu ORDER BY month_start) FILTER (scenario = 'base_plan') AS pp,
           avg(fx ORDER BY month_start) FILTER (scenario = 'actual') AS xa,
           avg(fx ORDER BY month_start) FILTER (scenario = 'base_plan') AS xp
    FROM geo_months JOIN compared_quarters USING (entity_id, quarter)
    WHERE scenario IN ('actual', 'base_plan')
    GROUP BY ALL
    HAVING count(adsrev) > 0
),
moves AS (
    SELECT *, (va - vp) * pp * xp AS volume, va * (pa - pp) * xp AS price, va * pa * (xa - xp) AS fx,
           (actual - plan) / nullif(volume + price + fx + 1e-9, 0) AS scale
    FROM sides
)
SELECT entity_id, quarter, geo, plan, actual, actual - plan AS variance,
       coalesce(volume * scale, 0) AS volume_effect,
       coalesce(price * scale, 0) AS price_effect,
       coalesce(fx * scale, 0) AS fx_effect,
       round_even(variance - (volume_effect + price_effect + fx_effect), 0) AS residual
FROM moves
