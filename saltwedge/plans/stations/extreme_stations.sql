-- uses: station_summary, stored_stations
WITH deviations AS (
    SELECT *, median(mean_value) OVER (PARTITION BY variable) AS typical_value
    FROM station_summary
    WHERE value_count > 0
), ranked AS (
    SELECT
        *,
        round(abs(mean_value - typical_value), 9) AS abs_dev,
        row_number() OVER (PARTITION BY variable ORDER BY abs_dev DESC, station_id)::INT AS place
    FROM deviations
)
SELECT
    variable, place, station_id, mean_value, typical_value, abs_dev,
    stored_stations.station_id IS NOT NULL AS listed, latitude, longitude
FROM ranked
LEFT JOIN stored_stations USING (station_id)
WHERE place <= 5
