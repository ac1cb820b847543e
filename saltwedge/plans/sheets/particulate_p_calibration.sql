-- uses: clean_particulate_p
WITH fits AS (
    SELECT
        raw_file,
        regr_slope(absorbance, number) AS slope,
        regr_intercept(absorbance, number) AS intercept,
        regr_r2(absorbance, number) AS r_squared
    FROM clean_particulate_p
    JOIN texts ON written = sample_label
    WHERE is_standard AND absorbance IS NOT NULL
    GROUP BY raw_file
    HAVING count(DISTINCT number) > 1 AND count(DISTINCT absorbance) > 1
)
SELECT
    raw_file, row_no, sample_label, absorbance,
    (absorbance - intercept) / nullif(slope, 0) AS conc,
    r_squared, r_squared < 0.999 AS flagged
FROM clean_particulate_p
LEFT JOIN fits USING (raw_file)
WHERE NOT is_standard AND sample_label IS NOT NULL
