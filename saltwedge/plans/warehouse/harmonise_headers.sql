-- uses: cruise_headers
SELECT *, count(*) OVER (PARTITION BY file_path, sheet_name, sheet_role, column_name) > 1 AS collides
FROM (
    SELECT
        file_path, sheet_name, sheet_role, col_no, header,
        coalesce(
            target_name,
            trim(regexp_replace(regexp_replace(header_text, '[^a-z0-9_]', '_', 'g'), '_+', '_', 'g'), '_')
        ) AS column_name,
        target_name IS NOT NULL AS aliased
    FROM cruise_headers
)
