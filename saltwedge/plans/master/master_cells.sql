-- uses: master_numbers
SELECT entry_no, sample_id, unnest(['TN', 'DOC']) AS analyte, unnest([tn, doc]) AS master_value
FROM master_numbers
