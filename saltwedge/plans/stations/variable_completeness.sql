-- uses: variable_values
SELECT
    variable, year,
    count(*) AS row_count,
    count(value) AS present_count,
    count(*) FILTER (held = -999999) AS sentinel_count,
    count(*) FILTER (held IS NULL OR NOT isfinite(held)) AS null_count,
    present_count / row_count AS present_share,
    count(DISTINCT station_id) FILTER (value IS NOT NULL) AS stations_measured
FROM variable_values
GROUP BY variable, year
