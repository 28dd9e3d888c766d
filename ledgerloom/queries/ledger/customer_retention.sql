WITH billings AS (
    SELECT entity_id, customer_id, year(posting_date) * 4 + quarter(posting_date) - 1 AS period, sum(amount) AS billing
    FROM (SELECT DISTINCT * FROM ledger_entries)
    WHERE lower(trim(account_code, ' ')) = 'cloud_revenue'
      AND posting_date IS NOT NULL AND amount IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
),
periods AS (
    SELECT entity_id, unnest(generate_series(min(period), max(period))) AS period FROM billings GROUP BY entity_id
),
customers AS (
    FROM (SELECT entity_id, customer_id, period, billing AS later FROM billings WHERE billing > 0)
    FULL JOIN (SELECT entity_id, customer_id, period + 4 AS period, billing AS earlier FROM billings WHERE billing > 0)
    USING (entity_id, customer_id, period)
)
SELECT entity_id, period // 4 || '-Q' || period % 4 + 1 AS quarter,
       coalesce(sum(earlier), 0)::DECIMAL(28, 2) AS opening,
       coalesce(sum(later) FILTER (earlier IS NULL), 0)::DECIMAL(28, 2) AS won,
       coalesce(sum(later - earlier) FILTER (later > earlier), 0)::DECIMAL(28, 2) AS expansion,
       coalesce(sum(earlier - later) FILTER (later < earlier), 0)::DECIMAL(28, 2) AS contraction,
       coalesce(sum(earlier) FILTER (later IS NULL), 0)::DECIMAL(28, 2) AS lost,
       coalesce(sum(later), 0)::DECIMAL(28, 2) AS closing,
       count(earlier) AS opening_customers, count(later) FILTER (earlier IS NULL) AS won_customers,
       count(earlier) FILTER (later IS NULL) AS lost_customers, count(later) AS closing_customers,
       (closing - won)::DOUBLE / nullif(opening, 0) AS net_retention,
       lost_customers / nullif(opening_customers, 0) AS churn
FROM periods LEFT JOIN customers USING (entity_id, period)
GROUP BY entity_id, period
