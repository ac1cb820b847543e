-- uses: dated_curves
WITH yearly AS (
    SELECT
        curve_id, year(started_at)::INT AS year,
        count(*) AS runs,
        count(slope) AS fitted,
        count(*) FILTER (curve_status = 'flagged') AS flagged,
        median(slope) AS median_slope,
        min(r_squared) AS worst_r_squared
    FROM dated_curves
    WHERE started_at IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, this.median_slope - previous.median_slope AS slope_change
FROM yearly this
LEFT JOIN yearly previous ON previous.curve_id = this.curve_id AND previous.year = this.year - 1
