SELECT description, (upper(description) LIKE '%DISCOUNT%' OR upper(description) LIKE '%POSTAGE%' OR upper(description) LIKE '%CARRIAGE%' OR upper(description) LIKE '%MANUAL%') AS has_keyword FROM raw_events
