-- uses: master_cells, usable_results
SELECT
    entry_no, analyte, sample_id, master_value,
    avg(conc) AS result_value,
    count(*) AS results,
    master_value - result_value AS difference
FROM master_cells
JOIN usable_results USING (sample_id, analyte)
GROUP BY entry_no, analyte, sample_id, master_value
HAVING abs(difference) > 0.1 * abs(result_value) + 1e-9
