-- Current version per measurement (greatest last_modified), kept when not delivered and valued.
SELECT measurement_id, series_id, time, value, validation_code, detection_limit, flag, comment, last_modified, landed_at
FROM measurements
QUALIFY row_number() OVER (PARTITION BY measurement_id ORDER BY last_modified DESC, landed_at DESC) = 1
    AND validation_code IS DISTINCT FROM 'V' AND value IS NOT NULL
