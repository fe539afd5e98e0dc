WITH loaded AS (
    SELECT count(*) AS n FROM landing_rows
    WHERE try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') >= DATE '2023-12-05' AND try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') < DATE '2023-12-06'
)
SELECT 'source_rows' AS measure, count(*) AS row_count FROM landing_rows
UNION ALL
SELECT 'loaded_rows', n FROM loaded
UNION ALL
SELECT 'table_rows', (SELECT count(*) FROM raw_events) + n FROM loaded
