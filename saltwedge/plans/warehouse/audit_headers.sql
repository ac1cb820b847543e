-- uses: cruise_headers
SELECT *, count(*) OVER (PARTITION BY sheet_role, header) AS locations
FROM (
    SELECT DISTINCT sheet_role, header_text AS header, split_part(file_path, '/', -1) || '::' || sheet_name AS location
    FROM cruise_headers
    WHERE target_name IS NULL
)
