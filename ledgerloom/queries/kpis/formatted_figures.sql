-- uses: figure_styles
SELECT entity_id, scenario, quarter,
       shown['revenue'].money AS revenue_text,
       shown['frontier_operating_income'].money AS frontier_text,
       shown['fcf'].card AS fcf_card,
       shown['revenue_per_head'].card AS revenue_per_head_card,
       shown['operating_margin'].percent AS operating_margin_text,
       shown['revenue_yoy'].signed AS revenue_yoy_text
FROM figure_styles
