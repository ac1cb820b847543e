-- uses: carbon_nitrogen_results
SELECT sample_name AS sample_id, if(analyte = 'NPOC', 'DOC', 'TN') AS analyte, conc, raw_file
FROM carbon_nitrogen_results
WHERE conc IS NOT NULL AND analyte IN ('NPOC', 'TN')
