-- uses: carbon_nitrogen_results
SELECT
    sample_name, analyte,
    count(*) AS attempts,
    count(*) FILTER (curve_status = 'flagged') AS flagged,
    count(*) FILTER (curve_status = 'No curve available') AS no_curve,
    max(r_squared) AS best_r_squared,
    list_sort(list(DISTINCT raw_file)) AS raw_files
FROM carbon_nitrogen_results
WHERE analyte IS NOT NULL
GROUP BY sample_name, analyte
HAVING NOT bool_or(conc IS NOT NULL AND curve_status = 'ok')
