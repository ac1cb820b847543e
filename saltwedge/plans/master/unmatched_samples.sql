-- uses: master_cells, usable_results
SELECT sample_id, analyte, 'not in master' AS problem, count(*) AS occurrences
FROM usable_results
ANTI JOIN sample_master USING (sample_id)
GROUP BY ALL
UNION ALL
SELECT sample_id, analyte, 'no result', count(*)
FROM master_cells
ANTI JOIN usable_results USING (sample_id, analyte)
WHERE sample_id IS NOT NULL AND master_value IS NULL
GROUP BY ALL
