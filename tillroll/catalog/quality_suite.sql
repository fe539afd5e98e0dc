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
orders AS (
    SELECT invoice_no,
           max(customer_id) AS customer_id,
           max(invoice_date) AS invoice_date,
           sum(line_value) AS order_total,
           CAST(sum(quantity) AS BIGINT) AS order_quantity,
           max(load_date) AS load_date
    FROM stg
    WHERE invoice_no IS NOT NULL
    GROUP BY invoice_no
),
products AS (
    SELECT stock_code, description FROM (
        SELECT stock_code, description,
               row_number() OVER (PARTITION BY stock_code
                                  ORDER BY invoice_date ASC NULLS FIRST, description ASC NULLS LAST) AS r
        FROM stg WHERE stock_code IS NOT NULL)
    WHERE r = 1
),
customers AS (
    SELECT customer_id, max(country) AS country
    FROM stg WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
report AS (
    SELECT 'stg_events' AS model, 'invoice_no' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg WHERE invoice_no IS NULL) AS failures
    UNION ALL
    SELECT 'stg_events' AS model, 'stock_code' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg WHERE stock_code IS NULL) AS failures
    UNION ALL
    SELECT 'stg_events' AS model, 'invoice_date' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg WHERE invoice_date IS NULL) AS failures
    UNION ALL
    SELECT 'stg_events' AS model, 'load_date' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg WHERE load_date IS NULL) AS failures
    UNION ALL
    SELECT 'dim_customers' AS model, 'customer_id' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM customers WHERE customer_id IS NULL) AS failures
    UNION ALL
    SELECT 'dim_customers' AS model, 'country' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM customers WHERE country IS NULL) AS failures
    UNION ALL
    SELECT 'dim_products' AS model, 'stock_code' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM products WHERE stock_code IS NULL) AS failures
    UNION ALL
    SELECT 'fct_order_lines' AS model, 'invoice_no' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM lines WHERE invoice_no IS NULL) AS failures
    UNION ALL
    SELECT 'fct_order_lines' AS model, 'stock_code' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM lines WHERE stock_code IS NULL) AS failures
    UNION ALL
    SELECT 'fct_order_lines' AS model, 'invoice_date' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM lines WHERE invoice_date IS NULL) AS failures
    UNION ALL
    SELECT 'fct_order_lines' AS model, 'quantity' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM lines WHERE quantity IS NULL) AS failures
    UNION ALL
    SELECT 'fct_order_lines' AS model, 'unit_price' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM lines WHERE unit_price IS NULL) AS failures
    UNION ALL
    SELECT 'fct_order_lines' AS model, 'line_value' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM lines WHERE line_value IS NULL) AS failures
    UNION ALL
    SELECT 'fct_order_lines' AS model, 'load_date' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM lines WHERE load_date IS NULL) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'invoice_no' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM orders WHERE invoice_no IS NULL) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'invoice_date' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM orders WHERE invoice_date IS NULL) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'order_total' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM orders WHERE order_total IS NULL) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'order_quantity' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM orders WHERE order_quantity IS NULL) AS failures
    UNION ALL
    SELECT 'fct_orders' AS model, 'load_date' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM orders WHERE load_date IS NULL) AS failures
    UNION ALL
    SELECT 'dim_customers', 'customer_id', 'unique', (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
    UNION ALL
    SELECT 'dim_products', 'stock_code', 'unique', (SELECT count(*) FROM (SELECT stock_code FROM products WHERE stock_code IS NOT NULL GROUP BY stock_code HAVING count(*) > 1))
    UNION ALL
    SELECT 'fct_orders', 'invoice_no', 'unique', (SELECT count(*) FROM (SELECT invoice_no FROM orders WHERE invoice_no IS NOT NULL GROUP BY invoice_no HAVING count(*) > 1))
)
SELECT model, column_name, check_type, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM report
