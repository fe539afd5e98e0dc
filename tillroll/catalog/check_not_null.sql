SELECT * FROM raw_events WHERE invoice_no IS NULL
