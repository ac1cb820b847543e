-- uses: nutrient_cells
WITH cups AS (
    SELECT
        raw_file, row_no,
        max(cell) FILTER (title = 'SampleType') AS kind,
        max(number) FILTER (title = 'SampleIdentity') AS nominal
    FROM nutrient_cells
    GROUP BY ALL
), readings AS (
    SELECT
        raw_file, row_no, title AS analyte,
        if(kind LIKE '%S%' AND number IS NOT NULL, nominal, NULL) AS x,
        if(x IS NOT NULL, number, NULL) AS y,
        if(kind LIKE '%D%', number, NULL) AS drift
    FROM nutrient_cells
    JOIN cups USING (raw_file, row_no)
    WHERE title IN ('NO3 NO2', 'PO4', 'NO2', 'NH4', 'D Si')
)
SELECT
    raw_file, analyte,
    count(x) AS standards,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared,
    count(drift) AS drift_cups,
    if(drift_cups > 1, 100 * (arg_max(drift, row_no) / nullif(arg_min(drift, row_no), 0) - 1), NULL) AS drift_pct
FROM readings
GROUP BY raw_file, analyte
