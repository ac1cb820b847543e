-- uses: variable_values
-- The test of every station and variable. The pooled series have a null station_id.
WITH means AS (
    SELECT {station_id: station_id, variable: variable} AS series, year, month, round(avg(value), 9) AS mean
    FROM variable_values
    WHERE sampled_at IS NOT NULL AND value IS NOT NULL
    GROUP BY variable, year, month, ROLLUP (station_id)
), pairs AS (
    SELECT
        series,
        sum(sign(later.mean - earlier.mean))::BIGINT AS score,
        median((later.mean - earlier.mean) / (later.year - earlier.year)) AS slope
    FROM means earlier
    JOIN means later USING (series, month)
    WHERE earlier.year < later.year
    GROUP BY series
), seasons AS (
    SELECT series, sum(t) AS n, n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5)) AS spread
    FROM (SELECT series, month, count(*) AS t FROM means GROUP BY series, month, mean)
    GROUP BY series, month
), scores AS (
    SELECT
        series.station_id, series.variable, months, coalesce(score, 0) AS s, variance,
        if(s = 0, 0, (s - sign(s)) / sqrt(variance)) AS z,
        least(abs(z), 9) AS x,
        slope
    FROM (SELECT series, sum(n)::BIGINT AS months, sum(spread) / 18 AS variance FROM seasons GROUP BY series)
    LEFT JOIN pairs USING (series)
), tails AS (
    -- The normal integral as its power series, the sum of x^(2k+1) / (1 * 3 * ... * (2k+1)).
    SELECT
        *,
        1 - sqrt(2 / pi()) * exp(-x * x / 2) * list_sum([
            pow(x, 2 * k + 1) * pow(2, k) * exp(lgamma(k + 1) - lgamma(2 * k + 2)) FOR k IN range(120)
        ]) AS p_value
    FROM scores
)
SELECT
    station_id, variable, months, s, variance, z, p_value,
    if(p_value < 0.05, if(z > 0, 'increasing', 'decreasing'), 'no trend') AS trend,
    slope
FROM tails
