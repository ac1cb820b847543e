-- uses: texts
SELECT file_path, sheet_name, sheet_role, row_no, is_header, col_no::INT AS col_no, cell, stripped, parsed, number
FROM (
    SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS col_no
    FROM (
        SELECT
            *,
            row_no = min(row_no) OVER (PARTITION BY file_path, sheet_name) AS is_header,
            unnest(['station', 'master']) AS sheet_role
        FROM cruise_sheets
    )
)
JOIN texts ON written = cell
WHERE cell <> '' AND contains(lower(sheet_name), sheet_role)
