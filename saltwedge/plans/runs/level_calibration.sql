-- uses: level_fits
SELECT raw_file, analyte, levels, slope, intercept, r_squared, r_squared <= 0.999 AS needs_adjustment
FROM level_fits
WHERE NOT legacy
