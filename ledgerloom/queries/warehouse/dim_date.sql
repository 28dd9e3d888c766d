-- uses: gold_publish
SELECT DISTINCT strftime(month_start, '%Y%m%d')::INTEGER AS date_key, month_start,
       year(month_start)::INTEGER AS year, quarter, month(month_start)::INTEGER AS month,
       strftime(month_start, '%Y-%m') AS fiscal_period
FROM gold_publish
