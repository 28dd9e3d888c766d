-- uses: gold_publish
SELECT * EXCLUDE (quarter) FROM gold_publish
