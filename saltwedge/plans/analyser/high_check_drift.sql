-- uses: high_checks
SELECT
    raw_file, curve_id,
    count(*) AS checks,
    max(abs(pct)) AS high_check_pct,
    count(measured_at) AS timed_checks,
    if(count(DISTINCT measured_at) > 1, regr_slope(conc, elapsed_hours), NULL) AS drift_per_hour,
    if(count(DISTINCT measured_at) > 1, regr_intercept(conc, elapsed_hours), NULL) AS start_conc
FROM high_checks
GROUP BY raw_file, curve_id
