-- uses: gold_publish, three_statement_plan, code_dimensions
-- One row for each row of each warehouse output, with its entity and control value.
WITH gold AS (
    SELECT * FROM gold_publish
    UNION ALL BY NAME
    SELECT * FROM three_statement_plan ANTI JOIN gold_publish USING (entity_id, scenario, month_start)
),
loaded AS (SELECT * FROM gold SEMI JOIN code_dimensions ON dimension = 'scenario' AND code = scenario),
amounts AS (
    SELECT entity_id, unnest([
        ads_revenue, cloud_revenue, new_geo_revenue, device_revenue, revenue, cogs, gross_profit, rnd_expense,
        snm_expense, gna_expense, operating_income, sbc, interest_income, tax, net_income,
        platform_operating_income, frontier_operating_income]) AS amount
    FROM loaded
),
geos AS (
    SELECT entity_id, unnest([
        [adsrev_na, mau_na, arpu_na, fx_na],
        [adsrev_eu, mau_eu, arpu_eu, fx_eu],
        [adsrev_apac, mau_apac, arpu_apac, fx_apac],
        [adsrev_latam, mau_latam, arpu_latam, fx_latam],
        [adsrev_row, mau_row, arpu_row, fx_row]]) AS cells
    FROM loaded
),
people AS (
    SELECT entity_id, unnest([
        [comp_engineering, hc_engineering],
        [comp_research, hc_research],
        [comp_sales_marketing, hc_sales_marketing],
        [comp_g_and_a, hc_g_and_a],
        [comp_operations, hc_operations]]) AS cells
    FROM loaded
)
SELECT 'gold_monthly' AS table_name, entity_id, revenue AS control FROM gold
UNION ALL SELECT 'staging_csv', entity_id, revenue FROM gold
UNION ALL SELECT 'dim_date', NULL, NULL FROM gold GROUP BY month_start
UNION ALL SELECT 'dim_' || dimension, NULL, NULL FROM code_dimensions
UNION ALL SELECT 'fact_pl', entity_id, amount FROM amounts WHERE amount IS NOT NULL
UNION ALL SELECT 'fact_revenue', entity_id, cells[1] FROM geos WHERE list_count(cells) > 0
UNION ALL SELECT 'fact_headcount', entity_id, cells[1] FROM people WHERE list_count(cells) > 0
UNION ALL SELECT 'fact_balance_sheet', entity_id, total_assets FROM loaded
UNION ALL SELECT 'fact_cash_flow', entity_id, cfo FROM loaded
UNION ALL SELECT 'fact_drivers', entity_id, marketing_spend FROM loaded
