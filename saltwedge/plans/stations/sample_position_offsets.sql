-- uses: sample_points, station_points
SELECT
    station_id, count(*) AS samples, median(metres) AS median_offset_m, max(metres) AS max_offset_m,
    count(*) FILTER (metres > 500) AS far_samples
FROM (
    SELECT station_id, 2 * 6378137 * asin(list_distance(sample_point, station_point) / 2) AS metres
    FROM sample_points
    JOIN station_points USING (station_id)
    WHERE sample_point IS NOT NULL
)
GROUP BY station_id
