SELECT customer_id, replace(trim(customer_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '.0', '') AS customer_id_clean, trim(
replace(customer_id, '.0', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS customer_id_legacy FROM raw_events
