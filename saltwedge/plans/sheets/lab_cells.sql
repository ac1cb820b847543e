-- uses: lab_rows, texts
SELECT dataset, raw_file, row_no, is_first, filled, col_no::INT AS col_no, cell, stripped, number
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS col_no FROM lab_rows)
JOIN texts ON written = cell
WHERE cell <> ''
