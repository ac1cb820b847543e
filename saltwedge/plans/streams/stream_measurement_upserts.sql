-- uses: first_load_rows, stored_measurements
SELECT
    * EXCLUDE (row_no) REPLACE (max(node_schism) OVER same AS node_schism, max(ctd_number) OVER same AS ctd_number)
FROM (SELECT * FROM stored_measurements UNION ALL BY NAME SELECT * FROM first_load_rows)
WINDOW same AS (PARTITION BY station_id, sampled_at, layer)
QUALIFY load_id IS NOT DISTINCT FROM max(load_id) OVER same
