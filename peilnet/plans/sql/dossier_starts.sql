-- Each start-sheet row with the id of an earlier registration and the action to take.
WITH starts AS (
    SELECT CASE WHEN json_exists(sourcedocument_data, '$.objectIdAccountableParty')
                THEN json_extract_string(sourcedocument_data, '$.objectIdAccountableParty')
                ELSE json_extract_string(sourcedocument_data, '$.object_id_accountable_party') END AS k,
           bro_id, status
    FROM upload_tasks WHERE registration_type = 'GLD_StartRegistration'
), earlier AS (
    SELECT k, min(bro_id) FILTER (WHERE status = 'COMPLETED') AS broId FROM starts WHERE k IS NOT NULL GROUP BY k
)
SELECT s.objectIdAccountableParty, s.gmwBroId, s.tubeNumber, s.deliveryAccountableParty, s.groundwaterMonitoringNets,
       s.projectNumber, e.broId,
       CASE WHEN e.k IS NOT NULL THEN 'registered'
            WHEN regexp_full_match(s.groundwaterMonitoringNets, '\s*\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]\s*')
                 AND len(regexp_extract_all(s.groundwaterMonitoringNets, '''([^'']*)''|"([^"]*)"', 0)) > 0 THEN 'new'
            ELSE 'no_nets' END AS action
FROM start_sheet s LEFT JOIN earlier e ON s.objectIdAccountableParty = e.k
