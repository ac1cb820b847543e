-- uses: calibration_curves
SELECT
    raw_file, row_no, curve_id, conc, top_standard, measured_at,
    epoch(measured_at - first(measured_at IGNORE NULLS) OVER run_so_far) / 3600 AS elapsed_hours,
    if(top_standard > 0, 100 * (conc - top_standard) / top_standard, NULL) AS pct
FROM kept_injections
JOIN calibration_curves USING (raw_file, curve_id)
WHERE cal_curve IS NOT NULL
    AND conc > 1.5
    AND list_has_any([sample_name, sample_id], ['Spike', 'H', trunc(top_standard)::BIGINT::VARCHAR])
WINDOW run_so_far AS (PARTITION BY raw_file, curve_id ORDER BY row_no)
