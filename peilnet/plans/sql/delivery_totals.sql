-- Tasks, time-value pairs and distinct dossiers of completed level-addition tasks.
SELECT count(*) AS tasks,
       CAST(coalesce(sum(coalesce(TRY_CAST(json_extract(sourcedocument_data, '$.timeValuePairsCount') AS BIGINT), 0)), 0) AS BIGINT) AS pairs,
       count(DISTINCT bro_id) AS dossiers
FROM upload_tasks
WHERE status = 'COMPLETED' AND registration_type = 'GLD_Addition'
