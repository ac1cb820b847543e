-- uses: keyed_loads
SELECT
    station_id, sampled_at, layer,
    count(*) AS row_count, count(DISTINCT load_id) AS load_count, count(DISTINCT source_file) AS file_count,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM keyed_loads
GROUP BY ALL
HAVING count(*) > 1
