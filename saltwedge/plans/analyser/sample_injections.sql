-- uses: kept_injections
SELECT raw_file, row_no, curve_id, sample_name, conc, area
FROM kept_injections
WHERE cal_curve IS NOT NULL AND sample_name NOT IN ('QC', 'Q', 'L', 'H')
