-- uses: usable_entries
SELECT entity_id, month_start, account, sum(amount)::DECIMAL(28, 2) AS amount, count(*) AS entries,
       max(posting_date) AS last_posting_date
FROM usable_entries
GROUP BY ALL
