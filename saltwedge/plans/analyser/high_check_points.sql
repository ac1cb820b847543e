-- uses: high_check_drift
SELECT
    raw_file, row_no, curve_id, conc, top_standard, measured_at, elapsed_hours,
    start_conc + drift_per_hour * elapsed_hours AS fitted_conc
FROM high_checks
JOIN high_check_drift USING (raw_file, curve_id)
