-- uses: standard_levels
SELECT * EXCLUDE (legacy) FROM standard_levels WHERE NOT legacy
