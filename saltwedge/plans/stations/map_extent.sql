-- uses: station_summary, station_locations
SELECT
    variable, min(mean_value) AS min_value, median(mean_value) AS median_value, max(mean_value) AS max_value,
    (SELECT 1.03 * min(x) - 0.03 * max(x) FROM station_locations) AS x_min,
    (SELECT 1.03 * max(x) - 0.03 * min(x) FROM station_locations) AS x_max,
    (SELECT 1.03 * min(y) - 0.03 * max(y) FROM station_locations) AS y_min,
    (SELECT 1.03 * max(y) - 0.03 * min(y) FROM station_locations) AS y_max
FROM station_summary
GROUP BY variable
