-- uses: texts
SELECT sample_master.* REPLACE (nitrogen.number AS tn, carbon.number AS doc)
FROM sample_master
LEFT JOIN texts nitrogen ON nitrogen.written = tn
LEFT JOIN texts carbon ON carbon.written = doc
