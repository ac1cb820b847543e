-- uses: calibration_curves, level_calibration
SELECT
    raw_file, analyte, injection_r_squared, r_squared AS level_r_squared,
    CASE
        WHEN injection_r_squared IS NULL OR r_squared IS NULL THEN 'one fit only'
        WHEN injection_r_squared < 0.999 THEN if(r_squared <= 0.999, 'both flag', 'injection fit flags')
        ELSE if(r_squared <= 0.999, 'level fit flags', 'both pass')
    END AS verdict
FROM (SELECT raw_file, analyte, min(r_squared) AS injection_r_squared FROM calibration_curves GROUP BY ALL)
FULL JOIN level_calibration USING (raw_file, analyte)
WHERE analyte IS NOT NULL AND coalesce(injection_r_squared, r_squared) IS NOT NULL
