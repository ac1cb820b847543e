-- uses: variable_values
SELECT station_id, variable, year, month, count(*) AS value_count, avg(value) AS mean_value
FROM variable_values
WHERE sampled_at IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
