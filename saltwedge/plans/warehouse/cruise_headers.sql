-- uses: cruise_cells
SELECT file_path, sheet_name, sheet_role, col_no, cell AS header, header_text, target_name, target_type
FROM (SELECT *, lower(stripped) AS header_text FROM cruise_cells WHERE is_header AND stripped <> '')
LEFT JOIN header_aliases USING (sheet_role, header_text)
