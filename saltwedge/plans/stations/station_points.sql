-- Stations with a valid position, as unit vectors. Two vectors d apart are 2 * asin(d / 2) radians apart.
SELECT
    station_id,
    [
        cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)),
        sin(radians(latitude))
    ] AS station_point
FROM stations
WHERE abs(latitude) < 90 AND abs(longitude) <= 180
