-- Measurements with their position as a unit vector, which is null unless the position is valid.
SELECT
    station_id, sampled_at, layer,
    if(abs(latitude) < 90 AND abs(longitude) <= 180, [
        cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)),
        sin(radians(latitude))
    ], NULL) AS sample_point
FROM measurements
