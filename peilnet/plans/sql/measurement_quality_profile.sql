-- Current measurements per series and quality status.
WITH cur AS (
    SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                   THEN try_strptime(time, '%Y-%m-%dT%H:%M:%SZ') END AS utc_time
    FROM measurements
    QUALIFY row_number() OVER (PARTITION BY measurement_id ORDER BY last_modified DESC, landed_at DESC) = 1
)
SELECT series_id,
       CASE WHEN flag IS NULL THEN 'nogNietBeoordeeld' WHEN flag < 2 THEN 'goedgekeurd' WHEN flag < 5 THEN 'onbeslist'
            WHEN flag < 8 THEN 'afgekeurd' WHEN flag < 100 THEN 'nogNietBeoordeeld' WHEN flag < 200 THEN 'onbekend'
            ELSE 'Invalid value' END AS status_quality_control,
       count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE detection_limit IS NOT NULL) AS with_detection_limit,
       count(*) FILTER (WHERE validation_code = 'V') AS delivered
FROM cur GROUP BY 1, 2
