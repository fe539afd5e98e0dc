SELECT invoice_no, stock_code, invoice_date,
       sha256(concat_ws('|', CASE WHEN invoice_no IS NULL THEN 'N' ELSE 'S' || length(CAST(invoice_no AS VARCHAR)) || ':' || CAST(invoice_no AS VARCHAR) END, CASE WHEN stock_code IS NULL THEN 'N' ELSE 'S' || length(CAST(stock_code AS VARCHAR)) || ':' || CAST(stock_code AS VARCHAR) END, CASE WHEN invoice_date IS NULL THEN 'N' ELSE 'S' || length(CAST(invoice_date AS VARCHAR)) || ':' || CAST(invoice_date AS VARCHAR) END)) AS event_id
FROM (SELECT DISTINCT invoice_no, stock_code, invoice_date FROM raw_events)
