-- uses: stored_stations
SELECT
    station_id, latitude, longitude,
    if(abs(latitude) < 90 AND abs(longitude) <= 180, 6378137 * radians(longitude), NULL) AS x,
    if(x IS NULL, NULL, 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2))) AS y
FROM stored_stations
