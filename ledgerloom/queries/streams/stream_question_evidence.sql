-- uses: classify_intent, variance_review
WITH asked AS (
    SELECT DISTINCT question_id, entity_id, coalesce(fiscal_quarter, '2025-Q3') AS quarter, intent
    FROM finance_questions JOIN classify_intent USING (question_id, entity_id)
)
SELECT asked.*,
       CASE WHEN intent = 'forecast_change' THEN 'needs_forecast' WHEN v.ads_foots IS NULL THEN 'no_data'
            ELSE 'ok' END AS status,
       if(status = 'ok', v.operating_income_variance, NULL) AS operating_income_variance,
       if(intent IN ('revenue_change', 'variance_explanation'), v.ads_variance, NULL) AS ads_variance,
       if(status = 'ok' AND intent != 'revenue_change', v.comp_variance, NULL) AS comp_variance
FROM asked LEFT JOIN variance_review v USING (entity_id, quarter)
