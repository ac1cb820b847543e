-- uses: keyed_loads
SELECT
    load_id, row_no, station_id, sampled_at, layer,
    count(*) OVER same AS copies, row_no = min(row_no) OVER same AS is_first, source_file
FROM keyed_loads
WINDOW same AS (PARTITION BY load_id, station_id, sampled_at, layer)
QUALIFY copies > 1
