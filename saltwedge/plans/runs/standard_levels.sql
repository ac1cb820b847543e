-- uses: trimmed_injections
SELECT legacy, raw_file, analyte, spl_no, count(*) AS replicates, avg(conc) AS mean_conc, avg(area) AS mean_area
FROM trimmed_injections
WHERE sample_type = 'Standard' AND analyte IS NOT NULL AND spl_no IS NOT NULL
GROUP BY ALL
