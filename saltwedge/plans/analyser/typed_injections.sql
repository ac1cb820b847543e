SELECT
    * REPLACE (
        if(isfinite(conc), nullif(conc, -999999), NULL) AS conc,
        if(isfinite(area), nullif(area, -999999), NULL) AS area,
        nullif(spl_no, -999999) AS spl_no
    ),
    CASE
        WHEN regexp_full_match(date_time, '\d{4}/\d\d?/\d\d? \d\d?:\d\d:\d\d')
            THEN try_strptime(date_time, '%Y/%m/%d %H:%M:%S')
        WHEN regexp_full_match(date_time, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M')
            THEN try_strptime(date_time, '%m/%d/%Y %I:%M:%S %p')
    END AS measured_at
FROM injections
