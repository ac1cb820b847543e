-- uses: cruise_headers
WITH unmapped AS (
    SELECT sheet_role, header_text AS header, count(cell) AS cell_count
    FROM cruise_headers
    LEFT JOIN (SELECT * FROM cruise_cells WHERE NOT is_header AND cell <> '')
        USING (file_path, sheet_name, sheet_role, col_no)
    WHERE target_name IS NULL
    GROUP BY sheet_role, header_text
), pairs AS (
    SELECT *, list_distinct(string_split(header || header_text, '')) AS letters
    FROM unmapped
    JOIN header_aliases USING (sheet_role)
), best_aliases AS (
    -- The distance function counts bytes, so each letter is replaced by a single one.
    SELECT
        *,
        1 - levenshtein(
            array_to_string([chr(list_position(letters, letter)) FOR letter IN string_split(header, '')], ''),
            array_to_string([chr(list_position(letters, letter)) FOR letter IN string_split(header_text, '')], '')
        ) / greatest(length(header), length(header_text)) AS similarity
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY sheet_role, header, target_name ORDER BY similarity DESC, header_text) = 1
)
SELECT
    sheet_role, header,
    (row_number() OVER (PARTITION BY sheet_role, header ORDER BY similarity DESC, target_name))::INT AS place,
    target_name AS column_name, header_text AS alias_text, similarity, cell_count
FROM best_aliases
QUALIFY place <= 5
