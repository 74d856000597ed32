-- Sheet rows grouped into wells: fields of the lowest row, tube numbers in row order, fixed datum and owner.
WITH first AS (
    SELECT * FROM well_sheet WHERE putnaam IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY putnaam ORDER BY row_ord) = 1
), tubes AS (
    SELECT putnaam, count(*) AS n, list(filternummer ORDER BY row_ord) AS tube_numbers
    FROM well_sheet WHERE putnaam IS NOT NULL GROUP BY putnaam
)
SELECT f.putnaam AS object_id_accountable_party, f.putnaam[1:length(f.putnaam) - 1] AS nitg_code,
       f.kader_aanlevering AS delivery_context, f.kwaliteitsnorminrichting AS construction_standard,
       f.initiele_functie AS initial_function, f.maaiveld_stabiel AS ground_level_stable,
       f.putstabiliteit AS well_stability, f.beschermconstructie AS well_head_protector,
       coalesce(regexp_extract(f.inrichtingsdatum, '^([^T ]*)', 1), '') AS well_construction_date,
       CASE WHEN f.x_coordinaat_rd IS NOT NULL AND f.y_coordinaat_rd IS NOT NULL AND f.x_coordinaat_rd <> 0 AND f.y_coordinaat_rd <> 0
            THEN CAST(f.x_coordinaat_rd AS VARCHAR) || ' ' || CAST(f.y_coordinaat_rd AS VARCHAR) ELSE '' END AS delivered_location,
       f.methode_coordinatenbepaling AS horizontal_positioning_method, f.maaiveldpositie_m_nap AS ground_level_position,
       f.methode_maaiveldpositiebepaling AS ground_level_positioning_method, '00000000' AS owner,
       'NAP' AS local_vertical_reference_point, 'NAP' AS vertical_datum, 0.0::DOUBLE AS offset,
       t.n AS number_of_monitoring_tubes, t.tube_numbers
FROM first f JOIN tubes t ON t.putnaam = f.putnaam
