-- uses: usable_results
SELECT sample_id, carbon.conc AS doc, nitrogen.conc AS tn, carbon.raw_file AS doc_file, nitrogen.raw_file AS tn_file
FROM (SELECT * FROM usable_results WHERE analyte = 'DOC') carbon
FULL JOIN (SELECT * FROM usable_results WHERE analyte = 'TN') nitrogen USING (sample_id)
