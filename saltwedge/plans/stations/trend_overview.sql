-- uses: seasonal_tests, stored_stations
SELECT
    variable, coalesce(station_type, 'unknown') AS station_type,
    count(*) AS tested,
    count(*) FILTER (trend = 'increasing') AS increasing,
    count(*) FILTER (trend = 'decreasing') AS decreasing,
    count(*) FILTER (trend = 'no trend') AS no_trend,
    median(slope) AS median_slope
FROM seasonal_tests
LEFT JOIN stored_stations USING (station_id)
WHERE station_id IS NOT NULL AND slope IS NOT NULL
GROUP BY ALL
