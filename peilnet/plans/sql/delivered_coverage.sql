-- Per level dossier: delivered addition tasks, their pairs and the covered date range.
SELECT bro_id AS gld_bro_id, count(*) AS tasks,
       CAST(sum(coalesce(TRY_CAST(json_extract(sourcedocument_data, '$.timeValuePairsCount') AS BIGINT), 0)) AS BIGINT) AS pairs,
       min(json_extract_string(sourcedocument_data, '$.beginPosition')) AS first_begin,
       max(json_extract_string(sourcedocument_data, '$.endPosition')) AS last_end
FROM upload_tasks
WHERE registration_type = 'GLD_Addition' AND status IN ('COMPLETED', 'UNFINISHED') AND bro_id IS NOT NULL
GROUP BY bro_id
