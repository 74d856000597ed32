-- Sheet wells that cannot be registered, with every error: well fields from the first row, tube fields
-- per row in row order; a row without a name is a well of its own.
WITH keyed AS (
    SELECT *, coalesce(putnaam, chr(0) || CAST(row_ord AS VARCHAR)) AS well_key FROM well_sheet
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY well_key ORDER BY row_ord) - 1 AS i FROM keyed
), well_errors AS (
    SELECT well_key, unnest([
        CASE WHEN putnaam IS NULL THEN {'path': 'object_id_accountable_party', 'rule': 'required'} END,
        CASE WHEN kader_aanlevering IS NULL THEN {'path': 'delivery_context', 'rule': 'required'} END,
        CASE WHEN kwaliteitsnorminrichting IS NULL THEN {'path': 'construction_standard', 'rule': 'required'} END,
        CASE WHEN initiele_functie IS NULL THEN {'path': 'initial_function', 'rule': 'required'} END,
        CASE WHEN maaiveld_stabiel IS NULL THEN {'path': 'ground_level_stable', 'rule': 'required'} END,
        CASE WHEN beschermconstructie IS NULL THEN {'path': 'well_head_protector', 'rule': 'required'} END,
        CASE WHEN methode_coordinatenbepaling IS NULL THEN {'path': 'horizontal_positioning_method', 'rule': 'required'} END,
        CASE WHEN methode_maaiveldpositiebepaling IS NULL THEN {'path': 'ground_level_positioning_method', 'rule': 'required'} END
    ]) AS err FROM numbered WHERE i = 0
), tube_errors AS (
    SELECT well_key, unnest([
        CASE WHEN filternummer IS NULL THEN {'path': 'monitoring_tubes[' || i || '].tube_number', 'rule': 'required'} END,
        CASE WHEN buis_type IS NULL THEN {'path': 'monitoring_tubes[' || i || '].tube_type', 'rule': 'required'} END,
        CASE WHEN drukdop IS NULL THEN {'path': 'monitoring_tubes[' || i || '].artesian_well_cap_present', 'rule': 'required'} END,
        CASE WHEN voorzien_van_zandvang IS NULL THEN {'path': 'monitoring_tubes[' || i || '].sediment_sump_present', 'rule': 'required'} END,
        CASE WHEN buis_status IS NULL THEN {'path': 'monitoring_tubes[' || i || '].tube_status', 'rule': 'required'} END,
        CASE WHEN positie_bovenkantbuis_m_nap IS NULL THEN {'path': 'monitoring_tubes[' || i || '].tube_top_position', 'rule': 'required'} END,
        CASE WHEN methode_positiebepaling_bovenkantbuis IS NULL THEN {'path': 'monitoring_tubes[' || i || '].tube_top_positioning_method', 'rule': 'required'} END,
        CASE WHEN aanvulmateriaal_buis IS NULL THEN {'path': 'monitoring_tubes[' || i || '].tube_packing_material', 'rule': 'required'} END,
        CASE WHEN materiaal_peilbuis IS NULL THEN {'path': 'monitoring_tubes[' || i || '].tube_material', 'rule': 'required'} END,
        CASE WHEN lijm IS NULL THEN {'path': 'monitoring_tubes[' || i || '].glue', 'rule': 'required'} END,
        CASE WHEN filterlengte_m IS NULL THEN {'path': 'monitoring_tubes[' || i || '].screen_length', 'rule': 'required'} END,
        CASE WHEN kousmateriaal IS NULL THEN {'path': 'monitoring_tubes[' || i || '].sock_material', 'rule': 'required'} END,
        CASE WHEN lengte_stijgbuisdeel_m IS NULL THEN {'path': 'monitoring_tubes[' || i || '].plain_tube_part_length', 'rule': 'required'} END
    ]) AS err FROM numbered
), all_errors AS (
    SELECT * FROM well_errors UNION ALL SELECT * FROM tube_errors
), per_well AS (
    SELECT well_key, list_sort(list(err) FILTER (WHERE err IS NOT NULL)) AS errors FROM all_errors GROUP BY well_key
)
SELECT n.putnaam, n.row_ord AS first_row_ord, p.errors
FROM numbered n JOIN per_well p ON p.well_key = n.well_key
WHERE n.i = 0 AND len(p.errors) > 0
