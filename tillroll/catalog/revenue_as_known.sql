WITH ends AS (
    SELECT DISTINCT CAST(date_trunc('month', ingested_at) + INTERVAL 1 MONTH AS DATE) AS as_of FROM raw_events
),
known AS (
    SELECT as_of, invoice_no, stock_code, invoice_date, quantity, unit_price,
           row_number() OVER (
               PARTITION BY as_of, invoice_no, stock_code, invoice_date
               ORDER BY ingested_at DESC, source_file DESC, source_row_number DESC) AS nth
    FROM ends JOIN raw_events ON ingested_at < as_of
)
SELECT as_of, CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * unit_price) AS net_revenue
FROM known
WHERE nth = 1 AND invoice_no IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY ALL
