-- uses: calibration_curves
SELECT *
FROM calibration_curves
JOIN (SELECT raw_file, curve_id, min(measured_at) AS started_at FROM kept_injections GROUP BY ALL)
    USING (raw_file, curve_id)
