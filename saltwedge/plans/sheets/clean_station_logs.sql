-- uses: lab_cells
WITH kept_rows AS (
    SELECT *, first(cells) OVER sheet AS titles, row_number() OVER sheet AS place
    FROM lab_rows
    WHERE dataset = 'STATIONS' AND NOT is_first AND filled >= 4
    WINDOW sheet AS (PARTITION BY raw_file ORDER BY row_no)
), kept_columns AS (
    SELECT raw_file, col_no
    FROM lab_cells
    SEMI JOIN kept_rows USING (raw_file, row_no)
    GROUP BY ALL
    HAVING count(*) >= 4
), grid AS (
    SELECT raw_file, row_no, col_no, nullif(titles[col_no], '') AS header, nullif(cells[col_no], '') AS cell
    FROM kept_rows
    JOIN kept_columns USING (raw_file)
    WHERE place > 1
), codes AS (
    SELECT
        raw_file, row_no,
        first(cell ORDER BY col_no) FILTER (header = 'Line')
            || first(cell ORDER BY col_no) FILTER (header = 'Letter')
            || '-' || first(cell ORDER BY col_no) FILTER (header = 'Number') AS station_code
    FROM grid
    GROUP BY raw_file, row_no
)
SELECT * FROM grid JOIN codes USING (raw_file, row_no)
