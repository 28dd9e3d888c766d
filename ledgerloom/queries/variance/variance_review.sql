-- uses: bridge_totals, pl_variance
SELECT entity_id, quarter, ads_plan, ads_actual, ads_variance, volume_effect, price_effect, fx_effect,
       ads_gap < 1 AS ads_foots,
       headcount_effect + rate_effect AS comp_variance, headcount_effect, rate_effect, pay_gap < 1 AS comp_foots,
       max(variance) FILTER (line = 'revenue') AS revenue_variance,
       max(variance) FILTER (line = 'operating_income') AS operating_income_variance,
       max(variance) FILTER (line = 'net_income') AS net_income_variance
FROM bridge_totals JOIN pl_variance USING (entity_id, quarter)
GROUP BY ALL
