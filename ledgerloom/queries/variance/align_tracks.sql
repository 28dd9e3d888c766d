-- uses: geo_months
WITH reported AS (SELECT * FROM geo_months WHERE coalesce(mau, arpu, fx, adsrev) IS NOT NULL)
SELECT entity_id, month_start, geo,
       CASE WHEN p.scenario IS NULL THEN 'actual_only' WHEN a.scenario IS NULL THEN 'plan_only'
            ELSE 'both' END AS presence,
       a.mau AS mau_actual, p.mau AS mau_plan, a.arpu AS arpu_actual, p.arpu AS arpu_plan,
       a.fx AS fx_actual, p.fx AS fx_plan, a.adsrev AS adsrev_actual, p.adsrev AS adsrev_plan
FROM (FROM reported WHERE scenario = 'actual') a
FULL JOIN (FROM reported WHERE scenario = 'base_plan') p USING (entity_id, month_start, geo)
