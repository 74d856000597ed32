-- The start sheet left-joined to stored start registrations on the object id.
WITH s AS (
    SELECT uuid, bro_id, status,
           CASE WHEN json_exists(sourcedocument_data, '$.objectIdAccountableParty')
                THEN json_extract_string(sourcedocument_data, '$.objectIdAccountableParty')
                ELSE json_extract_string(sourcedocument_data, '$.object_id_accountable_party') END AS k
    FROM upload_tasks WHERE registration_type = 'GLD_StartRegistration'
)
SELECT sh.objectIdAccountableParty, sh.gmwBroId, sh.tubeNumber, s.uuid AS task_uuid, s.bro_id, s.status
FROM start_sheet sh LEFT JOIN s ON sh.objectIdAccountableParty = s.k
