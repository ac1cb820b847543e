-- uses: value_history, duplicate_measurement_keys
WITH compared AS (
    SELECT *, row_number() OVER versions = 1 AS is_new, held IS DISTINCT FROM lag(held) OVER versions AS differs
    FROM value_history
    WINDOW versions AS (PARTITION BY station_id, sampled_at, layer, name ORDER BY load_id NULLS FIRST)
), outcomes AS (
    SELECT load_id, row_no, is_new, bool_or(differs) AS differs FROM compared GROUP BY ALL
)
SELECT
    load_id,
    count(*) AS rows_in,
    count(copies) AS duplicate_rows,
    count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (NOT is_new AND differs) AS updated,
    count(*) FILTER (NOT is_new AND NOT differs) AS unchanged
FROM keyed_loads
LEFT JOIN duplicate_measurement_keys USING (load_id, row_no)
LEFT JOIN outcomes USING (load_id, row_no)
GROUP BY load_id
