-- uses: variable_values
SELECT
    station_id, year, month,
    count(*) AS value_count, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
    max(sampled_at) AS last_sampled_at
FROM variable_values
WHERE variable = 'npoc_ppm' AND sampled_at IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
