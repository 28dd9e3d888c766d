-- uses: geo_months, code_dimensions
SELECT entity_id, strftime(month_start, '%Y%m%d')::INTEGER AS date_key, s.member_key AS scenario_key,
       g.member_key AS geo_key, mau AS mau_millions, arpu, fx AS fx_rate, adsrev AS ads_revenue
FROM geo_months
JOIN code_dimensions s ON s.dimension = 'scenario' AND s.code = scenario
JOIN code_dimensions g ON g.dimension = 'geo' AND g.code = geo
WHERE coalesce(mau, arpu, fx, adsrev) IS NOT NULL
