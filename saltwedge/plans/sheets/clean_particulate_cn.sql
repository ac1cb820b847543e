-- uses: lab_cells
WITH sheet AS (
    SELECT * FROM lab_rows WHERE dataset = 'PCN'
), body AS (
    SELECT
        *,
        min(row_no) FILTER (regexp_full_match(cell, '[0-9]+')) OVER (PARTITION BY raw_file) AS first_reading
    FROM lab_cells
    WHERE dataset = 'PCN' AND NOT is_first AND filled >= 2
), located AS (
    SELECT *, max(row_no) FILTER (row_no < first_reading) OVER (PARTITION BY raw_file) AS units_row FROM body
)
SELECT
    located.raw_file, located.row_no, col_no,
    concat(titles.cells[col_no], ' ' || nullif(units.cells[col_no], '')) AS header,
    cell
FROM located
JOIN sheet titles ON titles.raw_file = located.raw_file AND titles.is_first
LEFT JOIN sheet units ON units.raw_file = located.raw_file AND units.row_no = units_row
WHERE located.row_no IS DISTINCT FROM units_row
