-- uses: aliased_rows, stored_stations
WITH incoming AS (
    SELECT
        *,
        coalesce(bare['station_id'], '-999999') AS station_id,
        (SELECT list(DISTINCT target_name) FROM cruise_headers WHERE sheet_role = 'station') AS supplied
    FROM aliased_rows
    WHERE sheet_role = 'station'
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY file_path, sheet_name, row_no) = 1
), merged AS (
    SELECT
        station_id,
        if('latitude' IN supplied, num['latitude'], latitude) AS latitude,
        if('longitude' IN supplied, num['longitude'], longitude) AS longitude,
        if('station_type' IN supplied, txt['station_type'], station_type) AS station_type,
        if('node_schism' IN supplied, txt['node_schism'], node_schism) AS node_schism,
        if('ave_depth_model_m' IN supplied, num['ave_depth_model_m'], ave_depth_model_m) AS ave_depth_model_m,
        if(file_path IS NULL, source_file, split_part(file_path, '/', -1)) AS source_file
    FROM stored_stations
    FULL JOIN incoming USING (station_id)
)
SELECT
    merged.*,
    CASE
        WHEN incoming.station_id IS NULL THEN 'untouched'
        WHEN stored_stations.station_id IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM stored_stations THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM merged
LEFT JOIN incoming USING (station_id)
LEFT JOIN stored_stations USING (station_id)
