WITH pb AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_no, stock_code, invoice_date, ingested_at
                                 ORDER BY source_file DESC, source_row_number DESC) AS r
    FROM raw_events
),
k AS (
    SELECT invoice_no, stock_code, invoice_date, ingested_at, quantity, unit_price, description,
           row_number() OVER (PARTITION BY invoice_no, stock_code, invoice_date ORDER BY ingested_at DESC) AS br,
           min(ingested_at) OVER (PARTITION BY invoice_no, stock_code, invoice_date) AS first_ingested_at
    FROM pb WHERE r = 1
),
pairs AS (
    SELECT w.invoice_no, w.stock_code, w.invoice_date, w.first_ingested_at, w.ingested_at AS winner_ingested_at,
           concat_ws(',',
               CASE WHEN w.quantity IS DISTINCT FROM p.quantity THEN 'quantity' END,
               CASE WHEN w.unit_price IS DISTINCT FROM p.unit_price THEN 'unit_price' END,
               CASE WHEN w.description IS DISTINCT FROM p.description THEN 'description' END) AS changed
    FROM k w JOIN k p ON w.invoice_no IS NOT DISTINCT FROM p.invoice_no AND w.stock_code IS NOT DISTINCT FROM p.stock_code AND w.invoice_date IS NOT DISTINCT FROM p.invoice_date
    WHERE w.br = 1 AND p.br = 2
)
SELECT * FROM pairs WHERE changed <> ''
