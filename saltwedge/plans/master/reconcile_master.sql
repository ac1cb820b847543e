-- uses: master_numbers, align_analytes
SELECT
    entry_no, sample_id,
    coalesce(own.tn, pair.tn) AS tn,
    coalesce(own.doc, pair.doc) AS doc,
    own.tn IS NULL AND pair.tn IS NOT NULL AS tn_filled,
    own.doc IS NULL AND pair.doc IS NOT NULL AS doc_filled,
    station_id, sample_date, notes
FROM master_numbers own
LEFT JOIN align_analytes pair USING (sample_id)
