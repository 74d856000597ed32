-- One level-addition document per chunk of 7000: dates, procedure attributes and the ordered pairs.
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
    SELECT *, row_number() OVER (PARTITION BY series_id, procedure_idx ORDER BY utc_time, measurement_id) AS position
    FROM matched
), chunked AS (
    SELECT *, CAST((position - 1) // 7000 AS BIGINT) AS chunk,
           strftime(timezone('Europe/Amsterdam', timezone('UTC', utc_time)), '%Y-%m-%dT%H:%M:%S')
           || printf('+%02d:00', date_diff('hour', utc_time, timezone('Europe/Amsterdam', timezone('UTC', utc_time)))) AS local_text,
           CASE WHEN flag IS NULL THEN 'nogNietBeoordeeld' WHEN flag < 2 THEN 'goedgekeurd' WHEN flag < 5 THEN 'onbeslist'
                WHEN flag < 8 THEN 'afgekeurd' WHEN flag < 100 THEN 'nogNietBeoordeeld' WHEN flag < 200 THEN 'onbekend'
                ELSE 'Invalid value' END AS status
    FROM numbered
), docs AS (
    SELECT series_id, procedure_idx, chunk, min(utc_time) AS first_time, max(utc_time) AS last_time,
           arg_max(time, position) AS result_time,
           list({'time': local_text, 'value': value, 'status_quality_control': status,
                 'censor_reason': CAST(NULL AS VARCHAR), 'censoring_limitvalue': CAST(NULL AS DOUBLE)}
                ORDER BY utc_time, measurement_id) AS pairs
    FROM chunked GROUP BY series_id, procedure_idx, chunk
)
SELECT d.series_id, d.procedure_idx, d.chunk, strftime(d.last_time, '%Y-%m-%d') AS date,
       strftime(d.first_time, '%Y-%m-%d') AS begin_position, strftime(d.last_time, '%Y-%m-%d') AS end_position,
       d.result_time, pa.e ->> 'observationtype' AS observation_type, pa.e ->> 'evaluationprocedure' AS evaluation_procedure,
       pa.e ->> 'measurementinstrumenttype' AS measurement_instrument_type,
       pa.e ->> 'processreference' AS process_reference,
       pa.e ->> 'airpressurecompensationtype' AS air_pressure_compensation_type,
       '00000000' AS investigator_kvk,
       CASE WHEN pa.e ->> 'observationtype' = 'reguliereMeting' THEN 'voorlopig' END AS validation_status,
       d.pairs
FROM docs d JOIN pe pa ON pa.series_id = d.series_id AND CAST(pa.i AS INTEGER) = d.procedure_idx
