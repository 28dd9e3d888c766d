-- uses: gold_publish
-- The current rows with one row per geo.
SELECT entity_id, scenario, month_start, quarter, 'na' AS geo,
       mau_na AS mau, arpu_na AS arpu, fx_na AS fx, adsrev_na AS adsrev
FROM gold_publish
UNION ALL
SELECT entity_id, scenario, month_start, quarter, 'eu', mau_eu, arpu_eu, fx_eu, adsrev_eu
FROM gold_publish
UNION ALL
SELECT entity_id, scenario, month_start, quarter, 'apac', mau_apac, arpu_apac, fx_apac, adsrev_apac
FROM gold_publish
UNION ALL
SELECT entity_id, scenario, month_start, quarter, 'latam', mau_latam, arpu_latam, fx_latam, adsrev_latam
FROM gold_publish
UNION ALL
SELECT entity_id, scenario, month_start, quarter, 'row', mau_row, arpu_row, fx_row, adsrev_row
FROM gold_publish
