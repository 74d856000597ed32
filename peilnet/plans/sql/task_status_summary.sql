-- Stored tasks per domain, registration type and status.
SELECT bro_domain, registration_type, status, count(*) AS tasks, min(created_at) AS first_created,
       max(updated_at) AS last_updated
FROM upload_tasks
GROUP BY bro_domain, registration_type, status
