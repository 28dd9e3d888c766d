-- uses: usable_adjustments
WITH by_month AS (
    SELECT *, t = plan_month OR (t > plan_month AND kind IN ('demand_miss', 'hiring_overrun')) AS applies
    FROM (SELECT *, unnest(range(36))::INTEGER AS t FROM usable_adjustments)
)
SELECT entity_id, kind, member_code, t AS plan_month,
       product(if(applies, 1 + magnitude, 1)) AS factor, (count(*) FILTER (applies))::INTEGER AS in_force
FROM by_month
GROUP BY entity_id, kind, member_code, t
