WITH c AS (
    SELECT source_file, sheet_row, CASE WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END AS ts, InvoiceDate, Quantity, UnitPrice FROM landing_rows
),
k AS (
    SELECT source_file, sheet_row,
           CASE WHEN InvoiceDate IS NOT NULL AND ts IS NULL THEN 'bad_timestamp'
                WHEN (trim(Quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) IS NULL OR NOT regexp_matches(trim(Quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')) THEN 'bad_quantity'
                WHEN (trim(UnitPrice, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) IS NOT NULL AND lower(trim(UnitPrice, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))) <> 'nan' AND NOT regexp_matches(trim(UnitPrice, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')) THEN 'bad_price' END AS reason
    FROM c
    WHERE (ts >= TIMESTAMP '2023-12-22 00:00:00' AND ts < TIMESTAMP '2023-12-23 00:00:00')
       OR (InvoiceDate IS NOT NULL AND ts IS NULL)
)
SELECT source_file, sheet_row, CASE WHEN reason IS NULL THEN 'loaded' ELSE 'quarantined' END AS status, reason FROM k
