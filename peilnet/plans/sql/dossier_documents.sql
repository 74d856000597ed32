-- Dossier start documents for start-sheet rows naming a well and a tube; nets parsed from the list cell.
SELECT objectIdAccountableParty AS object_id_accountable_party, gmwBroId AS gmw_bro_id, tubeNumber AS tube_number,
       CASE WHEN regexp_full_match(groundwaterMonitoringNets, '\s*\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]\s*')
                 AND len(regexp_extract_all(groundwaterMonitoringNets, '''([^'']*)''|"([^"]*)"', 0)) > 0
            THEN list_transform(regexp_extract_all(groundwaterMonitoringNets, '''([^'']*)''|"([^"]*)"', 0), lambda x: x[2:-2])
       END AS groundwater_monitoring_nets
FROM start_sheet
WHERE gmwBroId IS NOT NULL AND tubeNumber IS NOT NULL
