-- Per level dossier named by a location: level series, pending measurements and delivered or failed tasks.
WITH d AS (
    SELECT code AS location_code, json_extract_string(extra_metadata, '$.bro.broid_gld_imbro') AS gld_bro_id
    FROM locations WHERE json_extract_string(extra_metadata, '$.bro.broid_gld_imbro') IS NOT NULL
), s AS (
    SELECT t.series_id, d.gld_bro_id FROM timeseries t JOIN d ON t.location_code = d.location_code
    WHERE t.observation_type IN (28, 911)
), cur AS (
    SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                   THEN try_strptime(time, '%Y-%m-%dT%H:%M:%SZ') END AS utc_time
    FROM measurements
    QUALIFY row_number() OVER (PARTITION BY measurement_id ORDER BY last_modified DESC, landed_at DESC) = 1
), p AS (
    SELECT series_id, count(*) AS n, min(utc_time) AS oldest FROM cur
    WHERE validation_code IS DISTINCT FROM 'V' AND value IS NOT NULL AND utc_time IS NOT NULL GROUP BY series_id
), ds AS (
    SELECT s.gld_bro_id, count(DISTINCT s.series_id) AS series, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS pending,
           min(p.oldest) AS oldest_pending
    FROM s LEFT JOIN p ON p.series_id = s.series_id GROUP BY s.gld_bro_id
), loc AS (SELECT gld_bro_id, count(*) AS locations FROM d GROUP BY gld_bro_id),
tk AS (
    SELECT bro_id AS gld_bro_id,
           count(*) FILTER (WHERE status IN ('COMPLETED', 'UNFINISHED')) AS tasks_delivered,
           count(*) FILTER (WHERE status = 'FAILED') AS tasks_failed,
           max(json_extract_string(sourcedocument_data, '$.endPosition')) FILTER (WHERE status IN ('COMPLETED', 'UNFINISHED')) AS last_delivered_end
    FROM upload_tasks WHERE registration_type = 'GLD_Addition' AND bro_id IS NOT NULL GROUP BY bro_id
)
SELECT loc.gld_bro_id, loc.locations, coalesce(ds.series, 0) AS series, coalesce(ds.pending, 0) AS pending,
       ds.oldest_pending, coalesce(tk.tasks_delivered, 0) AS tasks_delivered,
       coalesce(tk.tasks_failed, 0) AS tasks_failed, tk.last_delivered_end
FROM loc LEFT JOIN ds ON ds.gld_bro_id = loc.gld_bro_id LEFT JOIN tk ON tk.gld_bro_id = loc.gld_bro_id
