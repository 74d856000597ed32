-- Object id, NITG code and coordinate text of each sheet row.
SELECT row_ord, putnaam AS object_id_accountable_party, putnaam[1:length(putnaam) - 1] AS nitg_code,
       CASE WHEN x_coordinaat_rd IS NOT NULL AND y_coordinaat_rd IS NOT NULL AND x_coordinaat_rd <> 0 AND y_coordinaat_rd <> 0
            THEN CAST(x_coordinaat_rd AS VARCHAR) || ' ' || CAST(y_coordinaat_rd AS VARCHAR) ELSE '' END AS delivered_location
FROM well_sheet
