-- uses: usable_entries
WITH calendar AS (
    SELECT entity_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM usable_entries
    GROUP BY entity_id
)
SELECT entity_id, month_start, count(entry_id) AS entries,
       coalesce(sum(amount) FILTER (account = 'ads_revenue'), 0)::DECIMAL(28, 2) AS ads_revenue,
       coalesce(sum(amount) FILTER (account = 'cloud_revenue'), 0)::DECIMAL(28, 2) AS cloud_revenue,
       coalesce(sum(amount) FILTER (account = 'new_geo_revenue'), 0)::DECIMAL(28, 2) AS new_geo_revenue,
       coalesce(sum(amount) FILTER (account = 'device_revenue'), 0)::DECIMAL(28, 2) AS device_revenue,
       coalesce(sum(amount) FILTER (account = 'infra_cost'), 0)::DECIMAL(28, 2) AS infra_cost,
       coalesce(sum(amount) FILTER (account = 'content_cost'), 0)::DECIMAL(28, 2) AS content_cost,
       coalesce(sum(amount) FILTER (account = 'device_cost'), 0)::DECIMAL(28, 2) AS device_cost,
       coalesce(sum(amount) FILTER (account = 'cash_comp'), 0)::DECIMAL(28, 2) AS cash_comp,
       coalesce(sum(amount) FILTER (account = 'sbc'), 0)::DECIMAL(28, 2) AS sbc,
       coalesce(sum(amount) FILTER (account = 'marketing_spend'), 0)::DECIMAL(28, 2) AS marketing_spend,
       coalesce(sum(amount) FILTER (account = 'capex'), 0)::DECIMAL(28, 2) AS capex
FROM calendar LEFT JOIN usable_entries USING (entity_id, month_start)
GROUP BY entity_id, month_start
