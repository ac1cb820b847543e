-- uses: typed_injections
WITH after_unknowns AS (
    SELECT *
    FROM typed_injections
    QUALIFY bool_or(sample_type IS DISTINCT FROM 'Unknown') OVER (PARTITION BY raw_file ORDER BY row_no)
), after_orphans AS (
    SELECT * EXCLUDE (ends_cut)
    FROM (
        SELECT
            *,
            bool_and(sample_type IS NOT DISTINCT FROM 'Standard') OVER run
                AND lead(row_no) OVER run IS NOT NULL
                AND lead(analyte) OVER run IS DISTINCT FROM analyte AS ends_cut
        FROM after_unknowns
        WINDOW run AS (PARTITION BY raw_file ORDER BY row_no)
    )
    QUALIFY coalesce(row_no > min(row_no) FILTER (ends_cut) OVER (PARTITION BY raw_file), true)
), after_failures AS (
    SELECT *
    FROM (
        SELECT
            *,
            bool_and(sample_type IS NOT DISTINCT FROM 'Standard') OVER run
                AND lead(sample_type) OVER run = 'Standard'
                AND lead(spl_no) OVER run < spl_no AS ends_cut
        FROM after_orphans
        WINDOW run AS (PARTITION BY raw_file ORDER BY row_no)
    )
    QUALIFY coalesce(row_no > max(row_no) FILTER (ends_cut) OVER (PARTITION BY raw_file), true)
)
SELECT
    raw_file, row_no,
    CASE
        WHEN after_unknowns.row_no IS NULL THEN 'leading_unknown'
        WHEN after_orphans.row_no IS NULL THEN 'orphan_standard'
        WHEN after_failures.row_no IS NULL THEN 'failed_standard'
    END AS cut_reason
FROM injections
LEFT JOIN after_unknowns USING (raw_file, row_no)
LEFT JOIN after_orphans USING (raw_file, row_no)
LEFT JOIN after_failures USING (raw_file, row_no)
