-- Per location and level type: whether the delivery job can use it, or why not.
WITH loc AS (
    SELECT code, json_extract_string(extra_metadata, '$.bro.broid_gld_imbro') AS gld FROM locations
), types AS (SELECT unnest([28, 911]) AS observation_type),
s AS (
    SELECT location_code, observation_type, count(*) AS n, min(series_id) AS series_id,
           bool_or(coalesce(json_type(json_extract(extra_metadata, '$.bro.procedure')) = 'OBJECT', false)
                   OR coalesce(json_array_length(json_extract(extra_metadata, '$.bro.procedure')), 0) > 0) AS has_proc
    FROM timeseries WHERE observation_type IN (28, 911) GROUP BY 1, 2
)
SELECT l.code, t.observation_type,
       CASE WHEN l.gld IS NULL THEN 'no_dossier_id' WHEN coalesce(s.n, 0) = 0 THEN 'no_series'
            WHEN s.n > 1 THEN 'several_series' WHEN NOT s.has_proc THEN 'no_procedure' ELSE 'ok' END AS reason,
       CASE WHEN s.n = 1 THEN s.series_id END AS series_id
FROM loc l CROSS JOIN types t LEFT JOIN s ON s.location_code = l.code AND s.observation_type = t.observation_type
