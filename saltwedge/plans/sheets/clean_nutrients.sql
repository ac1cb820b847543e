-- uses: nutrient_cells
SELECT
    raw_file, row_no,
    max(cell) FILTER (is_sample_id) AS sample_id,
    max(number) FILTER (title = 'NO3 NO2') AS no3_no2,
    max(number) FILTER (title = 'PO4') AS po4,
    max(number) FILTER (title = 'NO2') AS no2,
    max(number) FILTER (title = 'NH4') AS nh4,
    max(number) FILTER (title = 'D Si') AS d_si
FROM nutrient_cells
GROUP BY raw_file, row_no
HAVING bool_or(is_sample_id)
