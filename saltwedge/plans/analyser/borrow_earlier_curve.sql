-- uses: dated_curves
SELECT
    own.raw_file, own.curve_id, own.started_at,
    donor.raw_file AS donor_file,
    donor.r_squared AS donor_r_squared,
    epoch(own.started_at - donor.started_at) / 3600 AS age_hours
FROM dated_curves own
LEFT JOIN dated_curves donor
    ON donor.curve_id = own.curve_id AND donor.started_at < own.started_at AND donor.r_squared IS NOT NULL
WHERE own.curve_status = 'No curve available'
QUALIFY row_number() OVER (
    PARTITION BY own.raw_file, own.curve_id ORDER BY donor.started_at DESC, donor.raw_file
) = 1
