-- Gaps and overlaps between consecutive procedures, with the current well-timed measurements a gap loses.
WITH cur AS (
    SELECT * FROM measurements
    QUALIFY row_number() OVER (PARTITION BY measurement_id ORDER BY last_modified DESC, landed_at DESC) = 1
), m AS (
    SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                   THEN try_strptime(time, '%Y-%m-%dT%H:%M:%SZ') END AS utc_time
    FROM cur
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
), pairs AS (
    SELECT a.series_id, a.procedure_idx, a.end_time, b.start_time AS next_start
    FROM p a JOIN p b ON a.series_id = b.series_id AND b.procedure_idx = a.procedure_idx + 1
), found AS (
    SELECT series_id, procedure_idx,
           CASE WHEN end_time < next_start THEN 'gap' WHEN next_start < end_time THEN 'overlap' END AS kind,
           least(end_time, next_start) AS from_time, greatest(end_time, next_start) AS to_time
    FROM pairs
)
SELECT f.series_id, f.procedure_idx, f.kind, f.from_time, f.to_time,
       CASE WHEN f.kind = 'gap' THEN (SELECT count(*) FROM m WHERE m.series_id = f.series_id AND m.utc_time > f.from_time
                                       AND m.utc_time < f.to_time) ELSE 0 END AS measurements
FROM found f WHERE f.kind IS NOT NULL
