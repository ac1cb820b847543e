-- uses: standard_levels
SELECT
    legacy, raw_file, analyte,
    count(*) AS levels,
    max(x) - min(x) > 1e-9 AND max(y) - min(y) > 1e-9 AS fitted,
    if(fitted, regr_slope(y, x), NULL) AS slope,
    if(fitted, regr_intercept(y, x), NULL) AS intercept,
    if(fitted, regr_r2(y, x), NULL) AS r_squared
FROM (SELECT *, if(legacy, mean_area, mean_conc) AS x, if(legacy, mean_conc, mean_area) AS y FROM standard_levels)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY legacy, raw_file, analyte
