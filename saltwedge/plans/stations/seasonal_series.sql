-- uses: variable_values
SELECT
    station_id, sampled_at, layer, year, month, dayofyear(sampled_at)::INT AS day_of_year,
    dense_rank() OVER (PARTITION BY station_id ORDER BY year)::INT AS series_no,
    row_number() OVER (PARTITION BY station_id, year ORDER BY sampled_at, layer) AS point_no,
    value AS npoc_ppm
FROM variable_values
WHERE variable = 'npoc_ppm' AND sampled_at IS NOT NULL
