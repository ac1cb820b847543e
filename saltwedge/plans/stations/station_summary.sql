-- uses: variable_values
SELECT
    station_id, variable,
    count(value) AS value_count, avg(value) AS mean_value, median(value) AS median_value,
    min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS std_value
FROM variable_values
GROUP BY ALL
