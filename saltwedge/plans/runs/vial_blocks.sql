-- uses: trimmed_injections
WITH labelled AS (
    SELECT *, concat(sample_name, '-' || nullif(sample_id, '')) AS label
    FROM trimmed_injections
    WHERE sample_type = 'Unknown' AND analyte IS NOT NULL
), islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY legacy, raw_file, analyte ORDER BY row_no)
            - row_number() OVER (PARTITION BY legacy, raw_file, analyte, label ORDER BY row_no) AS island
    FROM labelled
)
SELECT
    legacy, raw_file, analyte,
    row_number() OVER (PARTITION BY legacy, raw_file, analyte ORDER BY min(row_no))::INT AS block_no,
    label,
    min(row_no) AS first_row_no,
    count(*) AS replicates,
    label LIKE '%QC%' AND label NOT LIKE '%Rinse%' AS is_check,
    if(bool_and(conc IS NOT NULL), avg(conc), NULL) AS mean_conc,
    if(bool_and(conc IS NOT NULL), stddev_samp(conc), NULL) AS std_conc,
    first(measured_at ORDER BY row_no) AS measured_at
FROM islands
GROUP BY legacy, raw_file, analyte, label, island
