-- uses: reconcile_master
WITH counts AS (
    SELECT
        'TN' AS analyte,
        (SELECT count(tn) FROM master_numbers) AS master_values,
        (SELECT count(tn) FROM align_analytes) AS result_values,
        count(tn) AS merged_values,
        count(DISTINCT entry_no) FILTER (tn_filled) AS entries_filled
    FROM reconcile_master
    UNION ALL
    SELECT
        'DOC',
        (SELECT count(doc) FROM master_numbers),
        (SELECT count(doc) FROM align_analytes),
        count(doc),
        count(DISTINCT entry_no) FILTER (doc_filled)
    FROM reconcile_master
)
SELECT analyte, master_values, result_values, merged_values, merged_values - master_values AS gained, entries_filled
FROM counts
