WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY invoice_no, stock_code, invoice_date
               ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
                        source_row_number DESC NULLS LAST) AS rn
    FROM raw_events
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
