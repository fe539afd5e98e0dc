SELECT invoice_no, stock_code, trim(invoice_no, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS invoice_no_clean, trim(stock_code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS stock_code_clean FROM raw_events
