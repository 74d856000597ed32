-- Position and chunk (runs of 7000) of each match within its series and procedure, by time then id.
WITH cur AS (
    SELECT * FROM measurements
    QUALIFY row_number() OVER (PARTITION BY measurement_id ORDER BY last_modified DESC, landed_at DESC) = 1
), m AS (
    SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                   THEN try_strptime(time, '%Y-%m-%dT%H:%M:%SZ') END AS utc_time
    FROM cur WHERE validation_code IS DISTINCT FROM 'V' AND value IS NOT NULL
), raw AS (
    SELECT series_id, json_extract(extra_metadata, '$.bro.procedure') AS j FROM timeseries
), arr AS (
    SELECT series_id, CASE json_type(j) WHEN 'ARRAY' THEN j WHEN 'OBJECT' THEN json_array(j) END AS a FROM raw
), pe AS (
    SELECT series_id, i, a -> ('$[' || i || ']') AS e
    FROM arr, (SELECT unnest(range(CAST(json_array_length(a) AS BIGINT))) AS i)
), p AS (
    SELECT series_id, CAST(i AS INTEGER) AS procedure_idx,
           TRY_CAST(replace(regexp_replace(e ->> 'start', 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS start_time,
           CASE WHEN (e ->> 'eind') IS NULL OR (e ->> 'eind') = 'None' THEN TIMESTAMP '5000-01-01 00:00:00'
                ELSE TRY_CAST(replace(regexp_replace(e ->> 'eind', 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS end_time
    FROM pe
), matched AS (
    SELECT m.*, p.procedure_idx
    FROM m JOIN p ON m.series_id = p.series_id AND m.utc_time BETWEEN p.start_time AND p.end_time
    WHERE m.utc_time IS NOT NULL
)
, numbered AS (
    SELECT measurement_id, series_id, procedure_idx,
           row_number() OVER (PARTITION BY series_id, procedure_idx ORDER BY utc_time, measurement_id) AS position
    FROM matched
)
SELECT measurement_id, series_id, procedure_idx, CAST((position - 1) // 7000 AS BIGINT) AS chunk,
       CAST(position AS BIGINT) AS position
FROM numbered
