-- uses: level_fits
SELECT
    raw_file, analyte, levels, slope, intercept,
    if(levels > 2, 1 - (1 - r_squared) * (levels - 1) / (levels - 2), NULL) AS adj_r_squared
FROM level_fits
WHERE legacy
