SELECT DISTINCT question_id, entity_id,
       CASE WHEN regexp_matches(words, 'forecast|outlook|next quarter|next two|projection') THEN 'forecast_change'
            WHEN regexp_matches(words, 'cost|optimi|efficien|save|cut') THEN 'cost_optimization'
            WHEN contains(words, 'revenue') AND regexp_matches(words, 'why|change|move|driver|down|up')
                THEN 'revenue_change'
            WHEN regexp_matches(words, 'budget|against plan|vs plan|versus plan') THEN 'budget_performance'
            ELSE 'variance_explanation' END AS intent
FROM (SELECT *, lower(question) AS words FROM finance_questions)
