-- uses: sample_points, station_points
SELECT station_id, sampled_at, layer, nearest_station_id, distance_m
FROM (SELECT * FROM sample_points ANTI JOIN stations USING (station_id))
LEFT JOIN LATERAL (
    SELECT
        known.station_id AS nearest_station_id,
        2 * 6378137 * asin(list_distance(sample_point, station_point) / 2) AS distance_m
    FROM station_points known
    WHERE distance_m <= 5000
    ORDER BY round(distance_m, 3), nearest_station_id
    LIMIT 1
) ON true
