-- uses: replicate_blocks, level_calibration
-- What run_report_folder returns, given the folder's exports as the table injections.
SELECT
    raw_file, analyte,
    analyte || ' ' || regexp_replace(split_part(split_part(raw_file, '/', -1), '.', 1), '[^0-9]', '', 'g')
        AS run_name,
    count(*) FILTER (NOT is_check) AS sample_blocks,
    count(*) FILTER (is_check) > 0 AS drift_check_available,
    r_squared, needs_adjustment
FROM (SELECT DISTINCT raw_file, analyte FROM trimmed_injections WHERE analyte IS NOT NULL AND NOT legacy)
LEFT JOIN replicate_blocks USING (raw_file, analyte)
LEFT JOIN level_calibration USING (raw_file, analyte)
GROUP BY ALL
