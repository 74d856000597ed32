-- The current measurements snapshot: newest version per id when its time is well formed.
WITH cur AS (
    SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                   THEN try_strptime(time, '%Y-%m-%dT%H:%M:%SZ') END AS utc_time
    FROM measurements
    QUALIFY row_number() OVER (PARTITION BY measurement_id ORDER BY last_modified DESC, landed_at DESC) = 1
)
SELECT measurement_id, series_id, time, value, validation_code, detection_limit, flag, comment, last_modified,
       landed_at, utc_time
FROM cur WHERE utc_time IS NOT NULL
