-- uses: carbon_nitrogen_results, stored_measurements
WITH lab AS (
    SELECT
        sample_name AS unique_id,
        avg(conc) FILTER (analyte = 'NPOC') AS npoc,
        avg(conc) FILTER (analyte = 'TN') AS tn,
        avg(conc) FILTER (analyte = 'IC') AS dic
    FROM carbon_nitrogen_results
    WHERE curve_status = 'ok'
    GROUP BY ALL
), merged AS (
    SELECT
        *,
        [coalesce(npoc_ppm, npoc), coalesce(tn_ppm, tn), coalesce(dic_ppm, dic)] AS afterwards,
        (list_count(afterwards) - list_count([npoc_ppm, tn_ppm, dic_ppm]))::INT AS filled
    FROM stored_measurements
    JOIN lab USING (unique_id)
)
SELECT
    station_id, sampled_at, layer, unique_id,
    afterwards[1] AS npoc_ppm, afterwards[2] AS tn_ppm, afterwards[3] AS dic_ppm, filled
FROM merged
WHERE filled > 0
