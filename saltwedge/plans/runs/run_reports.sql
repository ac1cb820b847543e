-- uses: vial_blocks
SELECT
    raw_file, first_row_no, analyte,
    analyte || ' ' || regexp_replace(split_part(split_part(raw_file, '/', -1), '.', 1), '[^0-9]', '', 'g')
        AS run_name,
    label, measured_at, mean_conc AS conc_mg_l
FROM vial_blocks
WHERE NOT is_check AND NOT legacy
