-- uses: warehouse_rows
SELECT table_name, count(*) AS row_count,
       CASE WHEN table_name NOT LIKE 'dim%' THEN coalesce(sum(abs(control)), 0) END AS control_total
FROM warehouse_rows
GROUP BY table_name
