-- Stored level additions: given observation ids kept, missing ones generated per task and role; the
-- default validation status by observation type.
WITH a AS (
    SELECT uuid, sourcedocument_data AS d FROM upload_tasks WHERE registration_type = 'GLD_Addition'
), f AS (
    SELECT uuid,
           CASE WHEN json_exists(d, '$.observationType') THEN json_extract_string(d, '$.observationType') ELSE json_extract_string(d, '$.observation_type') END AS kind,
           CASE WHEN json_exists(d, '$.validationStatus') THEN json_extract_string(d, '$.validationStatus') ELSE json_extract_string(d, '$.validation_status') END AS status,
           CASE WHEN json_exists(d, '$.observationId') THEN json_extract_string(d, '$.observationId') ELSE json_extract_string(d, '$.observation_id') END AS oid,
           CASE WHEN json_exists(d, '$.observationProcessId') THEN json_extract_string(d, '$.observationProcessId') ELSE json_extract_string(d, '$.observation_process_id') END AS pid,
           CASE WHEN json_exists(d, '$.measurementTimeseriesId') THEN json_extract_string(d, '$.measurementTimeseriesId') ELSE json_extract_string(d, '$.measurement_timeseries_id') END AS sid
    FROM a
), h AS (
    SELECT *, md5(uuid || chr(31) || 'observation') AS h1, md5(uuid || chr(31) || 'process') AS h2,
           md5(uuid || chr(31) || 'series') AS h3
    FROM f
)
SELECT uuid, kind AS observation_type,
       CASE WHEN kind = 'controlemeting' THEN NULL
            WHEN kind = 'reguliereMeting' AND (status IS NULL OR status = '') THEN 'onbekend'
            ELSE status END AS validation_status,
       CASE WHEN oid IS NOT NULL AND oid <> '' THEN oid
            ELSE '_' || h1[1:8] || '-' || h1[9:12] || '-' || h1[13:16] || '-' || h1[17:20] || '-' || h1[21:32] END AS observation_id,
       CASE WHEN pid IS NOT NULL AND pid <> '' THEN pid
            ELSE '_' || h2[1:8] || '-' || h2[9:12] || '-' || h2[13:16] || '-' || h2[17:20] || '-' || h2[21:32] END AS observation_process_id,
       CASE WHEN sid IS NOT NULL AND sid <> '' THEN sid
            ELSE '_' || h3[1:8] || '-' || h3[9:12] || '-' || h3[13:16] || '-' || h3[17:20] || '-' || h3[21:32] END AS measurement_timeseries_id
FROM h
