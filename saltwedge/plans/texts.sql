-- Every hand-typed text with its stripped form and the number that it states, if any.
SELECT
    written,
    regexp_replace(written, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS stripped,
    if(regexp_full_match(stripped, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(stripped AS DOUBLE), NULL)
        AS parsed,
    if(isfinite(parsed), nullif(parsed, -999999), NULL) AS number
FROM (
    SELECT unnest(cells) AS written FROM lab_sheets
    UNION SELECT unnest(cells) FROM cruise_sheets
    UNION SELECT unnest([tn, doc]) FROM sample_master
    UNION SELECT unnest([sample_name, sample_id]) FROM injections
)
