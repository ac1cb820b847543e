-- uses: high_check_drift
SELECT
    raw_file, curve_id, standards, coalesce(checks, 0) AS checks, top_standard, r_squared, curve_status,
    high_check_pct, max(row_no) AS last_row_no
FROM kept_injections
JOIN calibration_curves USING (raw_file, curve_id)
LEFT JOIN high_check_drift USING (raw_file, curve_id)
GROUP BY ALL
