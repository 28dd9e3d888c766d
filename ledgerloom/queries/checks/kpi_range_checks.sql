-- uses: kpi_suite
WITH ranges (kpi, low, high) AS (
    VALUES ('gross_margin', 0.4e0, 0.9e0), ('operating_margin', 0, 0.6), ('revenue_yoy', -0.5, 1)
)
SELECT entity_id, scenario, quarter, kpi, value,
       if(value > high, 'high', 'low') AS side, if(value > high, high, low) AS bound
FROM kpi_suite UNPIVOT (value FOR kpi IN (gross_margin, operating_margin, revenue_yoy))
JOIN ranges USING (kpi)
WHERE value NOT BETWEEN low AND high
