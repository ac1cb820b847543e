-- uses: calibration_curves
SELECT
    raw_file, row_no, curve_id, conc, area,
    intercept + slope * conc AS fitted_area,
    area - fitted_area AS residual,
    curve_status = 'flagged' AS flagged
FROM standard_injections
JOIN calibration_curves USING (raw_file, curve_id)
WHERE slope IS NOT NULL
