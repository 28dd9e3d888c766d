-- uses: policies
-- The weight of each entity's pools on each cost line, by its policies and its functions' allocations.
SELECT entity_id, unnest([
    {pool: 'depreciation', pl_line: 'cogs', weight: dep_cogs_share},
    ('depreciation', 'rnd_expense', (1 - dep_cogs_share) / 2),
    ('depreciation', 'gna_expense', (1 - dep_cogs_share) / 2),
    ('sbc', 'rnd_expense', 0.45), ('sbc', 'snm_expense', 0.25), ('sbc', 'gna_expense', 0.30),
    ('marketing_spend', 'snm_expense', 1),
    ('infra_cost', 'cogs', 1), ('content_cost', 'cogs', 1), ('device_cost', 'cogs', 1)], recursive := true)
FROM policies
UNION ALL
SELECT entity_id, 'pay:' || function_code, unnest(allocation, recursive := true) FROM function_assumptions
