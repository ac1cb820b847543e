-- uses: cruise_headers
SELECT
    target_name AS column_name, stripped AS cell_text,
    count(*) AS cell_count, count(DISTINCT file_path) AS file_count, min(file_path) AS first_file
FROM cruise_cells
JOIN cruise_headers USING (file_path, sheet_name, sheet_role, col_no)
WHERE sheet_role = 'master' AND NOT is_header AND target_type IN ('double', 'int')
    AND stripped <> '' AND number IS NULL AND parsed IS DISTINCT FROM -999999
GROUP BY ALL
