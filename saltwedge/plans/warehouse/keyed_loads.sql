SELECT DISTINCT
    * REPLACE (
        coalesce(nullif(regexp_replace(station_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ''), '-999999') AS station_id,
        date_trunc('second', sampled_at) AS sampled_at,
        coalesce(nullif(layer, ''), 'S') AS layer
    )
FROM measurement_loads
