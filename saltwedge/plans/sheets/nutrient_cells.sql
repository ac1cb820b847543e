-- uses: lab_cells
WITH body AS (
    SELECT * FROM lab_cells WHERE dataset = 'NUT' AND NOT is_first AND filled >= 2
), titles AS (
    SELECT raw_file, stripped AS title, min(col_no) AS col_no
    FROM lab_cells
    SEMI JOIN body USING (raw_file, col_no)
    WHERE dataset = 'NUT' AND is_first
    GROUP BY ALL
), complete AS (
    SELECT raw_file, max(col_no) FILTER (title = 'NeedleNumber') AS needle
    FROM titles
    WHERE title IN ('NeedleNumber', 'ResultID', 'Position', 'SampleType', 'SampleIdentity')
    GROUP BY raw_file
    HAVING count(*) = 5
), accepted AS (
    SELECT raw_file, max(col_no) AS sample_column
    FROM body
    JOIN complete USING (raw_file)
    WHERE col_no < needle
    GROUP BY raw_file
)
SELECT raw_file, row_no, title, col_no = sample_column AS is_sample_id, cell, number
FROM body
JOIN accepted USING (raw_file)
LEFT JOIN titles USING (raw_file, col_no)
