-- uses: standard_injections
WITH curves AS (
    SELECT raw_file, curve_id, first(analysis ORDER BY row_no) FILTER (analysis IS NOT NULL) AS analyte
    FROM kept_injections
    GROUP BY ALL
), tops AS (
    SELECT raw_file, curve_id, count(*) AS standards, max(conc) AS top_standard
    FROM standard_injections
    GROUP BY ALL
), fits AS (
    SELECT
        raw_file, curve_id,
        regr_slope(area, conc) AS slope,
        regr_intercept(area, conc) AS intercept,
        regr_r2(area, conc) AS r_squared
    FROM standard_injections
    GROUP BY ALL
    HAVING count(DISTINCT conc) > 1 AND count(DISTINCT area) > 1
)
SELECT
    raw_file, curve_id, analyte, coalesce(standards, 0) AS standards, top_standard, slope, intercept, r_squared,
    CASE
        WHEN r_squared IS NULL THEN 'No curve available'
        WHEN r_squared < 0.999 THEN 'flagged'
        ELSE 'ok'
    END AS curve_status
FROM curves
LEFT JOIN tops USING (raw_file, curve_id)
LEFT JOIN fits USING (raw_file, curve_id)
