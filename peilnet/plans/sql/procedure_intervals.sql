-- One closed interval per procedure of each series; bro.procedure is an object or a list.
WITH raw AS (
    SELECT series_id, json_extract(extra_metadata, '$.bro.procedure') AS j FROM timeseries
), arr AS (
    SELECT series_id, CASE json_type(j) WHEN 'ARRAY' THEN j WHEN 'OBJECT' THEN json_array(j) END AS a FROM raw
), p AS (
    SELECT series_id, i, a -> ('$[' || i || ']') AS e
    FROM arr, (SELECT unnest(range(CAST(json_array_length(a) AS BIGINT))) AS i)
)
SELECT series_id, CAST(i AS INTEGER) AS procedure_idx,
       TRY_CAST(replace(regexp_replace(e ->> 'start', 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS start_time,
       CASE WHEN (e ->> 'eind') IS NULL OR (e ->> 'eind') = 'None' THEN TIMESTAMP '5000-01-01 00:00:00'
            ELSE TRY_CAST(replace(regexp_replace(e ->> 'eind', 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS end_time,
       e ->> 'observationtype' AS observation_type,
       e ->> 'processreference' AS process_reference,
       e ->> 'evaluationprocedure' AS evaluation_procedure,
       e ->> 'measurementinstrumenttype' AS measurement_instrument_type,
       e ->> 'airpressurecompensationtype' AS air_pressure_compensation_type
FROM p
