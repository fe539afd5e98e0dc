SELECT source_file, sheet_row,
       row_number() OVER (PARTITION BY source_file ORDER BY sheet_row) + 1 AS source_row_number
FROM landing_rows
