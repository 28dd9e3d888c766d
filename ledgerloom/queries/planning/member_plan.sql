-- uses: three_statement_plan
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(mau|arpu|fx|adsrev|hc|comp)_')) FROM three_statement_plan
