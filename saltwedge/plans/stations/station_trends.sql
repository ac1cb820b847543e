-- uses: seasonal_tests
SELECT * EXCLUDE (variable) FROM seasonal_tests WHERE variable = 'npoc_ppm' AND station_id IS NOT NULL
