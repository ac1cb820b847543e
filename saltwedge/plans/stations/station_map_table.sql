-- uses: station_summary, station_locations
WITH medians AS (
    SELECT station_id, median_value, round(abs(median_value - median(median_value) OVER ()), 9) AS abs_dev
    FROM station_summary
    WHERE variable = 'npoc_ppm' AND value_count > 0
)
SELECT
    station_id, x, y, median_value AS npoc_ppm_median,
    station_id IN (SELECT station_id FROM medians ORDER BY abs_dev DESC, station_id LIMIT 5) AS is_extreme
FROM station_locations
LEFT JOIN medians USING (station_id)
