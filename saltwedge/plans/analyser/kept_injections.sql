-- uses: typed_injections
SELECT *, coalesce(cal_curve, origin) AS curve_id
FROM typed_injections
WHERE excluded = 0
    AND coalesce(sample_name, '') NOT LIKE '%Rinse%'
    AND coalesce(sample_id, '') NOT LIKE '%Rinse%'
    AND coalesce(cal_curve, origin) IS NOT NULL
