-- uses: cruise_headers
-- Each row of a sheet as maps from column name to the winning cell: as text, stripped and as a number.
WITH winners AS (
    SELECT *, coalesce(target_name, '') AS name
    FROM cruise_cells
    LEFT JOIN cruise_headers USING (file_path, sheet_name, sheet_role, col_no)
    WHERE NOT is_header
    QUALIFY col_no = min(col_no) OVER (PARTITION BY file_path, sheet_name, sheet_role, row_no, target_name)
)
SELECT
    file_path, sheet_name, sheet_role, row_no,
    map(list(name), list(cell)) AS raw,
    map(list(name), list(nullif(cell, '-999999'))) AS txt,
    map(list(name), list(nullif(stripped, ''))) AS bare,
    map(list(name), list(number)) AS num
FROM winners
GROUP BY file_path, sheet_name, sheet_role, row_no
