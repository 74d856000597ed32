-- Every stored task as a fresh submission.
SELECT uuid AS source_uuid, bro_domain, project_number, registration_type, request_type, 'PENDING' AS status,
       '' AS log, 0.0::DOUBLE AS progress, '' AS bro_id, bro_errors, '' AS bro_delivery_url, metadata, sourcedocument_data
FROM upload_tasks
