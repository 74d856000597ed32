-- Each sheet row as a monitoring tube with minimum lengths and the zero-sump rule.
SELECT row_ord, putnaam, filternummer AS tube_number, buis_type AS tube_type, drukdop AS artesian_well_cap_present,
       voorzien_van_zandvang AS sediment_sump_present, CAST(0 AS BIGINT) AS number_of_geo_ohm_cables,
       diameter_bovenkantbuis_mm AS tube_top_diameter, variabele_diameter AS variable_diameter,
       buis_status AS tube_status, positie_bovenkantbuis_m_nap AS tube_top_position,
       methode_positiebepaling_bovenkantbuis AS tube_top_positioning_method,
       aanvulmateriaal_buis AS tube_packing_material, materiaal_peilbuis AS tube_material, lijm AS glue,
       CASE WHEN filterlengte_m IS NOT NULL THEN greatest(filterlengte_m, 0.5) END AS screen_length,
       kousmateriaal AS sock_material,
       CASE WHEN lengte_stijgbuisdeel_m IS NOT NULL THEN greatest(lengte_stijgbuisdeel_m, 0.5) END AS plain_tube_part_length,
       nullif(zandvanglengte_m, 0.0) AS sediment_sump_length
FROM well_sheet
