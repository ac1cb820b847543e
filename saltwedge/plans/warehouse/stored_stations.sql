SELECT
    station_id,
    if(isfinite(latitude), nullif(latitude, -999999), NULL) AS latitude,
    if(isfinite(longitude), nullif(longitude, -999999), NULL) AS longitude,
    nullif(nullif(station_type, ''), '-999999') AS station_type,
    nullif(nullif(node_schism, ''), '-999999') AS node_schism,
    if(isfinite(ave_depth_model_m), nullif(ave_depth_model_m, -999999), NULL) AS ave_depth_model_m,
    nullif(nullif(source_file, ''), '-999999') AS source_file
FROM stations
