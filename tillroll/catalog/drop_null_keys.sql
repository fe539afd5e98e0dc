SELECT * FROM raw_events WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
