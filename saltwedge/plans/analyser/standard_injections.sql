-- uses: kept_injections
SELECT raw_file, row_no, curve_id, conc, area
FROM kept_injections
WHERE origin = curve_id AND conc IS NOT NULL AND area IS NOT NULL
