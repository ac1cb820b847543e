-- uses: sample_injections, calibration_curves
SELECT
    raw_file, curve_id, sample_name,
    count(*) AS replicates,
    avg(conc) AS reported_conc,
    (avg(area) - intercept) / slope AS recalculated_conc,
    recalculated_conc - reported_conc AS difference,
    curve_status
FROM sample_injections
JOIN calibration_curves USING (raw_file, curve_id)
WHERE slope <> 0 AND conc IS NOT NULL AND area IS NOT NULL
GROUP BY raw_file, curve_id, sample_name, intercept, slope, curve_status
