-- Stored dossier start registrations conformed: camelCase key first, whole numbers, lists of strings.
WITH s AS (
    SELECT uuid, sourcedocument_data AS d FROM upload_tasks WHERE registration_type = 'GLD_StartRegistration'
), picked AS (
    SELECT uuid,
           CASE WHEN json_exists(d, '$.objectIdAccountableParty') THEN d -> '$.objectIdAccountableParty' ELSE d -> '$.object_id_accountable_party' END AS party,
           CASE WHEN json_exists(d, '$.gmwBroId') THEN d -> '$.gmwBroId' ELSE d -> '$.gmw_bro_id' END AS gmw,
           CASE WHEN json_exists(d, '$.tubeNumber') THEN d -> '$.tubeNumber' ELSE d -> '$.tube_number' END AS tube,
           CASE WHEN json_exists(d, '$.groundwaterMonitoringNets') THEN d -> '$.groundwaterMonitoringNets' ELSE d -> '$.groundwater_monitoring_nets' END AS nets
    FROM s
)
SELECT uuid, party ->> '$' AS object_id_accountable_party, gmw ->> '$' AS gmw_bro_id,
       CASE WHEN TRY_CAST(tube ->> '$' AS DECIMAL(38, 10)) = floor(TRY_CAST(tube ->> '$' AS DECIMAL(38, 10)))
            THEN CAST(TRY_CAST(tube ->> '$' AS DECIMAL(38, 10)) AS BIGINT) END AS tube_number,
       CASE WHEN json_type(nets) = 'ARRAY'
                 AND len(list_filter(CAST(json_extract(nets, '$[*]') AS JSON[]), lambda x: json_type(x) <> 'VARCHAR')) = 0
            THEN CAST(json_extract_string(nets, '$[*]') AS VARCHAR[]) END AS groundwater_monitoring_nets
FROM picked
