WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY invoice_no, stock_code, invoice_date
               ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
                        source_row_number DESC NULLS LAST) AS rn
    FROM raw_events
),
stg AS (
    SELECT
        sha256(concat_ws('|', CASE WHEN invoice_no IS NULL THEN 'N' ELSE 'S' || length(CAST(invoice_no AS VARCHAR)) || ':' || CAST(invoice_no AS VARCHAR) END, CASE WHEN stock_code IS NULL THEN 'N' ELSE 'S' || length(CAST(stock_code AS VARCHAR)) || ':' || CAST(stock_code AS VARCHAR) END, CASE WHEN invoice_date IS NULL THEN 'N' ELSE 'S' || length(CAST(invoice_date AS VARCHAR)) || ':' || CAST(invoice_date AS VARCHAR) END)) AS event_id,
        trim(invoice_no, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS invoice_no,
        trim(stock_code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS stock_code,
        invoice_date,
        trim(replace(upper(description), 'ẞ', 'SS'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS description,
        quantity,
        unit_price,
        quantity * unit_price AS line_value,
        replace(trim(customer_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '.0', '') AS customer_id,
        trim(replace(upper(country), 'ẞ', 'SS'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS country,
        coalesce(quantity < 0, false) AS is_negative_quantity,
        customer_id IS NULL AS is_missing_customer_id,
        description IS NULL AS is_missing_description,
        coalesce(unit_price <= 0, false) AS is_invalid_price,
        coalesce(quantity >= 0 AND unit_price > 0 AND customer_id IS NOT NULL
                 AND description IS NOT NULL, false) AS is_valid_transaction,
        ingested_at,
        source_file,
        source_row_number,
        load_date
    FROM ranked
    WHERE rn = 1
),
lines AS (
    SELECT invoice_no, stock_code, customer_id, invoice_date, quantity, unit_price, line_value, load_date, country
    FROM stg
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
),
c AS (SELECT stock_code, count(*) AS approx_lines FROM lines GROUP BY stock_code)
SELECT stock_code, approx_lines FROM c WHERE approx_lines >= 0.01 * (SELECT sum(approx_lines) FROM c)
