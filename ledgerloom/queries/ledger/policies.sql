-- Each entity's opening balances and accounting policies, with defaults where it states none.
SELECT entity_id, opening_cash, other_assets,
       coalesce(useful_life_months, 48) AS life,
       coalesce(dep_cogs_share, 0.70) AS dep_cogs_share,
       coalesce(dso_days, 38) AS dso_days,
       coalesce(dpo_days, 52) AS dpo_days,
       coalesce(deferred_pct, 0.55) AS deferred_pct,
       coalesce(tax_rate, 0.16) AS tax_rate,
       coalesce(interest_rate, 0.035) AS interest_rate
FROM entity_assumptions
