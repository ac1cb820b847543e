SELECT
    station_id, sampled_at, layer, year(sampled_at)::INT AS year, month(sampled_at)::INT AS month, variable, held,
    if(isfinite(held), nullif(held, -999999), NULL) AS value
FROM measurements
UNPIVOT INCLUDE NULLS (held FOR variable IN (
    temp_c, do_mg_l, do_percent, conductivity_spc_us_cm, salinity_psu, ph, dic_ppm, npoc_ppm, tn_ppm,
    no3_no2_um, no3_um, no2_um, nh4_um, po4_um, dsi_um, pp_um, tdp_um, nitrogen_ug_l, carbon_ug_l,
    chla_ug_l, tss_mg_l
))
