-- uses: vial_blocks
SELECT
    raw_file, analyte,
    row_number() OVER (PARTITION BY raw_file, analyte ORDER BY block_no)::INT AS check_no,
    if(check_no % 2 = 1, 'low', 'high') AS series,
    label, measured_at, mean_conc
FROM vial_blocks
WHERE is_check AND NOT legacy
