-- uses: texts
WITH judged AS (
    SELECT
        injections.*,
        CASE
            WHEN coalesce(name.stripped, '') = '' THEN 'no name'
            WHEN sample_name IN ('Q', 'L', 'H') THEN 'short name'
            WHEN sample_name ILIKE '%qc%' AND sample_name <> 'QC' THEN 'odd name'
            WHEN sample_name = 'QC' AND coalesce(sample_id, '') NOT IN ('Check', 'Spike') AND id.number IS NULL
                THEN 'odd id'
        END AS problem
    FROM injections
    LEFT JOIN texts name ON name.written = sample_name
    LEFT JOIN texts id ON id.written = sample_id
    WHERE sample_type = 'Unknown' AND concat(sample_name, ' ', sample_id) NOT LIKE '%Rinse%'
)
SELECT raw_file, sample_name, sample_id, problem, count(*) AS row_count, min(row_no) AS first_row_no
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
