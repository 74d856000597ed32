-- Processing tasks whose log is exactly the invalid-XML message.
SELECT uuid, registration_type, created_at FROM upload_tasks
WHERE status = 'PROCESSING' AND log = 'XML is not valid'
