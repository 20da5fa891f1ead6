-- Cells of Excel files, each distinct cell row once.
SELECT DISTINCT path, upload_id, client_name, uploaded_at, sheet, sheet_idx, row_idx, col_idx, value
FROM sheet_cells WHERE regexp_matches(path, '(?i)\.(xlsx|xlsm|xls)$')
