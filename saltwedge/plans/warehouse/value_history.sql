-- uses: first_load_rows, stored_measurements
-- Every shared column of every version of a key, as text. The stored version has a null load_id.
SELECT * REPLACE (if(held = '-0.0', '0.0', held) AS held)
FROM (
    SELECT
        load_id, row_no, station_id, sampled_at, layer,
        COLUMNS(* EXCLUDE (load_id, row_no, station_id, sampled_at, layer, node_schism, ctd_number))::VARCHAR
    FROM (SELECT * FROM first_load_rows UNION ALL BY NAME SELECT * FROM stored_measurements)
)
UNPIVOT INCLUDE NULLS (held FOR name IN (COLUMNS(* EXCLUDE (load_id, row_no, station_id, sampled_at, layer))))
