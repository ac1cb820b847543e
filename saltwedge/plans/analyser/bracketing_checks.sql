-- uses: sample_injections, high_checks
SELECT
    s.raw_file, s.row_no, s.curve_id, s.sample_name,
    earlier.row_no AS before_row_no, later.row_no AS after_row_no,
    earlier.pct AS before_pct, later.pct AS after_pct
FROM (SELECT * FROM sample_injections ANTI JOIN high_checks USING (raw_file, row_no)) s
ASOF LEFT JOIN high_checks earlier
    ON s.raw_file = earlier.raw_file AND s.curve_id = earlier.curve_id AND s.row_no > earlier.row_no
ASOF LEFT JOIN high_checks later
    ON s.raw_file = later.raw_file AND s.curve_id = later.curve_id AND s.row_no < later.row_no
