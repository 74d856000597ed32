-- Per level dossier and UTC month: delivered pairs of delivered addition tasks and pending measurements.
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
), pend AS (
    SELECT s.gld_bro_id, strftime(c.utc_time, '%Y-%m') AS month, 1 AS pending, 0 AS delivered_pairs
    FROM cur c JOIN s ON s.series_id = c.series_id
    WHERE c.validation_code IS DISTINCT FROM 'V' AND c.value IS NOT NULL AND c.utc_time IS NOT NULL
), pairs AS (
    SELECT bro_id AS gld_bro_id, unnest(json_extract_string(sourcedocument_data, '$.timeValuePairs[*].time')) AS t
    FROM upload_tasks
    WHERE registration_type = 'GLD_Addition' AND status IN ('COMPLETED', 'UNFINISHED') AND bro_id IS NOT NULL
), deliv AS (
    SELECT gld_bro_id,
           strftime(TRY_CAST(t[1:19] AS TIMESTAMP) - to_hours(coalesce(TRY_CAST(t[20:22] AS INTEGER), 0)), '%Y-%m') AS month,
           0 AS pending, 1 AS delivered_pairs
    FROM pairs
)
SELECT gld_bro_id, month, CAST(sum(pending) AS BIGINT) AS pending, CAST(sum(delivered_pairs) AS BIGINT) AS delivered_pairs
FROM (SELECT * FROM pend UNION ALL SELECT * FROM deliv WHERE month IS NOT NULL)
GROUP BY gld_bro_id, month
