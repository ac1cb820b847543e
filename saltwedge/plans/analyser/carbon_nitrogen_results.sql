-- uses: sample_injections, high_check_drift
SELECT raw_file, curve_id, sample_name, analyte, avg(conc) AS conc, r_squared, curve_status, high_check_pct
FROM sample_injections
JOIN calibration_curves USING (raw_file, curve_id)
LEFT JOIN high_check_drift USING (raw_file, curve_id)
GROUP BY ALL
