-- uses: value_history
WITH compared AS (
    SELECT
        *,
        first(load_id) OVER versions IS NULL AS is_stored,
        held IS DISTINCT FROM first(held) OVER versions AS differs
    FROM value_history
    WINDOW versions AS (PARTITION BY station_id, sampled_at, layer, name ORDER BY load_id NULLS FIRST)
)
SELECT
    load_id, row_no, station_id, sampled_at, layer,
    if(is_stored, 'changed', 'new') AS outcome,
    coalesce(list(name ORDER BY name) FILTER (is_stored), []) AS changed_columns
FROM compared
WHERE differs OR NOT is_stored
GROUP BY ALL
