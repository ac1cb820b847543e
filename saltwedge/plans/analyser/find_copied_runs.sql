-- uses: typed_injections
WITH contents AS (
    SELECT
        raw_file,
        count(*) AS row_count,
        list(row(
            sample_type, analyte, sample_name, sample_id, origin, cal_curve, notes, date_time, analysis,
            result_text, spl_no, area, conc, nullif(inj_no, -999999), nullif(excluded, -999999),
            if(isfinite(manual_dilution), nullif(manual_dilution, -999999), NULL),
            if(isfinite(inj_vol), nullif(inj_vol, -999999), NULL)
        ) ORDER BY row_no) AS lines
    FROM typed_injections
    GROUP BY raw_file
)
SELECT raw_file, min(raw_file) OVER same AS group_file, count(*) OVER same AS copies, row_count
FROM contents
WINDOW same AS (PARTITION BY lines)
QUALIFY copies > 1
