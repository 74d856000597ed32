-- Every stored tube checked against the tube record at every depth, errors sorted by path.
WITH tubes AS (SELECT DISTINCT * FROM tubes), tube_errors AS (
    SELECT uuid, unnest([
        CASE WHEN tube_number IS NULL THEN {'path': 'tube_number', 'rule': 'required'} END,
        CASE WHEN tube_type IS NULL THEN {'path': 'tube_type', 'rule': 'required'} END,
        CASE WHEN artesian_well_cap_present IS NULL THEN {'path': 'artesian_well_cap_present', 'rule': 'required'} END,
        CASE WHEN sediment_sump_present IS NULL THEN {'path': 'sediment_sump_present', 'rule': 'required'} END,
        CASE WHEN tube_status IS NULL THEN {'path': 'tube_status', 'rule': 'required'} END,
        CASE WHEN tube_top_position IS NULL THEN {'path': 'tube_top_position', 'rule': 'required'} END,
        CASE WHEN tube_top_positioning_method IS NULL THEN {'path': 'tube_top_positioning_method', 'rule': 'required'} END,
        CASE WHEN tube_packing_material IS NULL THEN {'path': 'tube_packing_material', 'rule': 'required'} END,
        CASE WHEN tube_material IS NULL THEN {'path': 'tube_material', 'rule': 'required'} END,
        CASE WHEN glue IS NULL THEN {'path': 'glue', 'rule': 'required'} END,
        CASE WHEN screen_length IS NULL THEN {'path': 'screen_length', 'rule': 'required'} END,
        CASE WHEN sock_material IS NULL THEN {'path': 'sock_material', 'rule': 'required'} END,
        CASE WHEN plain_tube_part_length IS NULL THEN {'path': 'plain_tube_part_length', 'rule': 'required'} END
    ]) AS err FROM tubes
), cables AS (
    SELECT uuid, unnest(geo_ohm_cables) AS c, generate_subscripts(geo_ohm_cables, 1) - 1 AS ci FROM tubes
), cable_errors AS (
    SELECT uuid, CASE WHEN c.cable_number IS NULL
                      THEN {'path': 'geo_ohm_cables[' || ci || '].cable_number', 'rule': 'required'} END AS err
    FROM cables
), electrodes AS (
    SELECT uuid, ci, unnest(c.electrodes) AS e, generate_subscripts(c.electrodes, 1) - 1 AS ei FROM cables
), electrode_errors AS (
    SELECT uuid, unnest([
        CASE WHEN e.electrode_number IS NULL THEN {'path': 'geo_ohm_cables[' || ci || '].electrodes[' || ei || '].electrode_number', 'rule': 'required'} END,
        CASE WHEN e.electrode_packing_material IS NULL THEN {'path': 'geo_ohm_cables[' || ci || '].electrodes[' || ei || '].electrode_packing_material', 'rule': 'required'} END,
        CASE WHEN e.electrode_status IS NULL THEN {'path': 'geo_ohm_cables[' || ci || '].electrodes[' || ei || '].electrode_status', 'rule': 'required'} END
    ]) AS err FROM electrodes
), all_errors AS (
    SELECT * FROM tube_errors UNION ALL SELECT * FROM cable_errors UNION ALL SELECT * FROM electrode_errors
), per_tube AS (
    SELECT uuid, list_sort(list(err) FILTER (WHERE err IS NOT NULL)) AS errors FROM all_errors GROUP BY uuid
)
SELECT t.uuid, coalesce(len(p.errors), 0) = 0 AS valid,
       coalesce(p.errors, []::STRUCT(path VARCHAR, rule VARCHAR)[]) AS errors
FROM tubes t LEFT JOIN per_tube p ON p.uuid = t.uuid
