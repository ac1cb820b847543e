-- uses: keyed_loads
SELECT
    load_id, row_no, station_id, sampled_at, layer,
    nullif(nullif(COLUMNS('^(unique_id|cruise_id)$'), ''), '-999999'),
    nullif(sample_year, -999999) AS sample_year,
    nullif(nullif(COLUMNS('^(sample_date|time_.*|station_type|node_schism|ctd_number)$'), ''), '-999999'),
    list_filter([COLUMNS('itude|^ph$|_(m|c|l|percent|cm|psu|ppm|um)$')], lambda x: isfinite(x) AND x <> -999999)[1],
    nullif(nullif(COLUMNS('^(notes|source_file)$'), ''), '-999999')
FROM keyed_loads
QUALIFY row_no = min(row_no) OVER (PARTITION BY load_id, station_id, sampled_at, layer)
