-- Pending or processing tasks last updated more than 45 seconds before the newest update in the table.
WITH ref AS (SELECT max(updated_at) AS as_of FROM upload_tasks)
SELECT uuid, status, registration_type, updated_at,
       CAST(floor(epoch(as_of) - epoch(updated_at)) AS BIGINT) AS age_seconds
FROM upload_tasks, ref
WHERE status IN ('PENDING', 'PROCESSING') AND updated_at < as_of - INTERVAL 45 SECOND
