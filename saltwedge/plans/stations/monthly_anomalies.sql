-- uses: monthly_means
WITH anomalies AS (
    SELECT
        station_id, year, month, mean_value,
        avg(mean_value) OVER (PARTITION BY station_id, month) AS usual_value,
        mean_value - usual_value AS anomaly
    FROM monthly_means
    WHERE variable = 'npoc_ppm'
)
SELECT
    *,
    avg(anomaly) OVER (
        PARTITION BY station_id ORDER BY make_date(year, month, 1) RANGE INTERVAL 11 MONTHS PRECEDING
    ) AS smoothed
FROM anomalies
