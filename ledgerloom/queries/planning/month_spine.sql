SELECT entity_id, plan_month,
       make_date(start_year + plan_month // 12, plan_month % 12 + 1, 1) AS month_start,
       year(month_start)::INTEGER AS year, month(month_start)::INTEGER AS month,
       year(month_start) || '-Q' || quarter(month_start) AS quarter,
       coalesce(seasonality[month(month_start)], 1) AS season
FROM (SELECT *, unnest(range(36))::INTEGER AS plan_month FROM entity_assumptions)
