-- uses: seasonal_tests
SELECT * EXCLUDE (station_id) FROM seasonal_tests WHERE station_id IS NULL
