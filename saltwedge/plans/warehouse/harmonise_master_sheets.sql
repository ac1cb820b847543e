-- uses: aliased_rows
SELECT
    file_path, sheet_name, row_no,
    coalesce(bare['station_id'], '-999999') AS station_id,
    try_strptime(
        regexp_extract(bare['sample_date'], '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})$')
            || ' ' || regexp_extract(bare['time_local'], '^\d\d?:\d\d'),
        ['%Y-%m-%d %H:%M', '%m/%d/%Y %H:%M']
    ) AS sampled_at,
    coalesce(raw['layer'], 'S') AS layer,
    txt['unique_id'] AS unique_id,
    txt['cruise_id'] AS cruise_id,
    if(num['sample_year'] % 1 = 0, try_cast(num['sample_year'] AS INT), NULL) AS sample_year,
    txt['sample_date'] AS sample_date,
    txt['time_local'] AS time_local,
    txt['time_utc'] AS time_utc,
    txt['station_type'] AS station_type,
    txt['node_schism'] AS node_schism,
    txt['ctd_number'] AS ctd_number,
    num['latitude'] AS latitude,
    num['longitude'] AS longitude,
    num['latitude_intended'] AS latitude_intended,
    num['longitude_intended'] AS longitude_intended,
    num['measurement_depth_m'] AS measurement_depth_m,
    num['secchi_depth_m'] AS secchi_depth_m,
    num['sonar_depth_m'] AS sonar_depth_m,
    num['ave_depth_model_m'] AS ave_depth_model_m,
    num['temp_c'] AS temp_c,
    num['do_mg_l'] AS do_mg_l,
    num['do_percent'] AS do_percent,
    num['conductivity_spc_us_cm'] AS conductivity_spc_us_cm,
    num['salinity_psu'] AS salinity_psu,
    num['ph'] AS ph,
    num['dic_ppm'] AS dic_ppm,
    num['npoc_ppm'] AS npoc_ppm,
    num['tn_ppm'] AS tn_ppm,
    num['no3_no2_um'] AS no3_no2_um,
    num['no3_um'] AS no3_um,
    num['no2_um'] AS no2_um,
    num['nh4_um'] AS nh4_um,
    num['po4_um'] AS po4_um,
    num['dsi_um'] AS dsi_um,
    num['pp_um'] AS pp_um,
    num['tdp_um'] AS tdp_um,
    num['nitrogen_ug_l'] AS nitrogen_ug_l,
    num['carbon_ug_l'] AS carbon_ug_l,
    num['chla_ug_l'] AS chla_ug_l,
    num['tss_mg_l'] AS tss_mg_l,
    txt['notes'] AS notes,
    split_part(file_path, '/', -1) AS source_file
FROM aliased_rows
WHERE sheet_role = 'master'
