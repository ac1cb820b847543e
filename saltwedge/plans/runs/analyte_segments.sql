-- uses: trimmed_injections
WITH islands AS (
    SELECT
        raw_file, analyte, row_no,
        row_number() OVER (PARTITION BY raw_file ORDER BY row_no)
            - row_number() OVER (PARTITION BY raw_file, analyte ORDER BY row_no) AS island
    FROM trimmed_injections
    WHERE NOT legacy
)
SELECT
    raw_file,
    row_number() OVER (PARTITION BY raw_file ORDER BY min(row_no))::INT AS segment_no,
    analyte, min(row_no) AS first_row_no, max(row_no) AS last_row_no, count(*) AS row_count,
    count(*) OVER (PARTITION BY raw_file)::INT AS segments
FROM islands
GROUP BY raw_file, analyte, island
