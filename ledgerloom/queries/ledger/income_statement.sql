-- uses: ledger_monthly, allocate_costs
WITH allocated AS (
    SELECT entity_id, month_start, map_from_entries(list((pl_line, total))) AS borne FROM allocate_costs GROUP BY ALL
)
SELECT entity_id, month_start,
       (ads_revenue + cloud_revenue + new_geo_revenue + device_revenue)::DOUBLE AS revenue,
       (infra_cost + content_cost + device_cost)::DOUBLE + borne['cogs'] AS cogs,
       revenue - cogs AS gross_profit,
       borne['rnd_expense'] AS rnd_expense, borne['snm_expense'] AS snm_expense, borne['gna_expense'] AS gna_expense,
       rnd_expense + snm_expense + gna_expense AS opex,
       gross_profit - opex AS operating_income
FROM ledger_monthly JOIN allocated USING (entity_id, month_start)
