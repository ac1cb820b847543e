-- uses: vial_blocks, inverse_calibration
SELECT
    raw_file, first_row_no, analyte,
    CASE analyte WHEN 'TN' THEN stem[:2] || stem[6:] WHEN 'NPOC' THEN stem[3:] ELSE stem END AS run_name,
    label, measured_at, mean_conc AS conc_mg_l, adj_r_squared
FROM (SELECT *, regexp_replace(split_part(raw_file, '/', -1), '\.[^.]*$', '') AS stem FROM vial_blocks)
LEFT JOIN inverse_calibration USING (raw_file, analyte)
WHERE legacy AND regexp_full_match(label, '[\s\pZ]*\d+(\.\d+)?(-\d+(\.\d+)?)*[\s\pZ]*')
