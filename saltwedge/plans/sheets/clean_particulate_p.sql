-- uses: lab_rows, texts
WITH layouts AS (
    SELECT raw_file, list_position(cells, 'Sample') AS label_at, list_position(cells, 'Absorbance') AS reading_at
    FROM lab_rows
    WHERE dataset = 'PP' AND is_first AND list_contains(cells, 'Sample')
)
SELECT
    raw_file, row_no,
    nullif(cells[label_at], '') AS sample_label,
    reading.number AS absorbance,
    nominal.number IS NOT NULL AND nominal.written LIKE '%.%' AS is_standard
FROM lab_rows
JOIN layouts USING (raw_file)
LEFT JOIN texts nominal ON nominal.written = cells[label_at]
LEFT JOIN texts reading ON reading.written = cells[reading_at]
WHERE dataset = 'PP' AND NOT is_first AND filled >= 2
