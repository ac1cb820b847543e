-- uses: variable_values
SELECT
    station_id, year,
    avg(value) FILTER (month = 1) AS m01,
    avg(value) FILTER (month = 2) AS m02,
    avg(value) FILTER (month = 3) AS m03,
    avg(value) FILTER (month = 4) AS m04,
    avg(value) FILTER (month = 5) AS m05,
    avg(value) FILTER (month = 6) AS m06,
    avg(value) FILTER (month = 7) AS m07,
    avg(value) FILTER (month = 8) AS m08,
    avg(value) FILTER (month = 9) AS m09,
    avg(value) FILTER (month = 10) AS m10,
    avg(value) FILTER (month = 11) AS m11,
    avg(value) FILTER (month = 12) AS m12
FROM variable_values
WHERE variable = 'npoc_ppm' AND sampled_at IS NOT NULL
GROUP BY ALL
