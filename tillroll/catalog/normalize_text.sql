SELECT description, country, trim(replace(upper(description), 'ẞ', 'SS'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS description_clean, trim(replace(upper(country), 'ẞ', 'SS'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS country_clean FROM raw_events
