-- Each delivered level addition with a corrected measurement that no task carries yet, and the present values of all its measurements.
WITH outcome AS (
    SELECT * FROM task_history QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY observed_at DESC, status DESC) = 1
), delivered AS (
    SELECT DISTINCT task_key FROM outcome WHERE status IN ('COMPLETED', 'UNFINISHED')
), cur AS (
    SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                   THEN try_strptime(time, '%Y-%m-%dT%H:%M:%SZ') END AS utc_time
    FROM measurements
    QUALIFY row_number() OVER (PARTITION BY measurement_id ORDER BY last_modified DESC, landed_at DESC) = 1
), member AS (
    SELECT DISTINCT d.task_key, d.measurement_id, cur.last_modified > d.last_modified AND NOT EXISTS (
               SELECT 1 FROM delivery_members k
               WHERE k.measurement_id = cur.measurement_id AND k.last_modified = cur.last_modified) AS is_changed,
           cur.utc_time, cur.value, cur.flag
    FROM delivery_members d JOIN delivered USING (task_key) JOIN cur USING (measurement_id)
)
SELECT task_key, any_value(json_extract_string(o.metadata, '$.broId')) AS bro_id, 'replace' AS request_type,
       'eigenCorrectie' AS correction_reason, count(DISTINCT measurement_id) FILTER (WHERE is_changed) AS changed,
       coalesce(list({'time': strftime(timezone('Europe/Amsterdam', timezone('UTC', utc_time)), '%Y-%m-%dT%H:%M:%S')
                  || printf('+%02d:00', date_diff('hour', utc_time, timezone('Europe/Amsterdam', timezone('UTC', utc_time)))),
             'value': value, 'status_quality_control':
             CASE WHEN flag IS NULL THEN 'nogNietBeoordeeld' WHEN flag < 2 THEN 'goedgekeurd' WHEN flag < 5 THEN 'onbeslist'
                  WHEN flag < 8 THEN 'afgekeurd' WHEN flag < 100 THEN 'nogNietBeoordeeld' WHEN flag < 200 THEN 'onbekend'
                  ELSE 'Invalid value' END} ORDER BY utc_time, measurement_id)
           FILTER (WHERE value IS NOT NULL AND utc_time IS NOT NULL), []) AS pairs
FROM member JOIN (SELECT DISTINCT task_key, metadata FROM outbox) o USING (task_key)
GROUP BY task_key HAVING count(*) FILTER (WHERE is_changed) > 0
