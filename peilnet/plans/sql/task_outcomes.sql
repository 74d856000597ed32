-- Latest status, first registry id and last observation per task, from its status history.
SELECT uuid, min(task_key) AS task_key,
       arg_max(status, observed_at) AS status,
       arg_min(bro_id, observed_at) FILTER (WHERE bro_id IS NOT NULL) AS bro_id,
       arg_max(status, observed_at) IN ('COMPLETED', 'UNFINISHED') AS delivered,
       max(observed_at) AS last_observed
FROM task_history
GROUP BY uuid
