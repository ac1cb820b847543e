-- uses: stream_measurement_upserts
SELECT * EXCLUDE (load_id) FROM stream_measurement_upserts
