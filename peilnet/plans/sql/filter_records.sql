-- Completed level-addition tasks, projected.
SELECT uuid, status, registration_type, bro_id FROM upload_tasks
WHERE status = 'COMPLETED' AND registration_type = 'GLD_Addition'
