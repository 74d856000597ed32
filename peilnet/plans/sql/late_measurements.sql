-- Pending measurements older than the newest delivered time of their series.
WITH cur AS (
    SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                   THEN try_strptime(time, '%Y-%m-%dT%H:%M:%SZ') END AS utc_time
    FROM measurements
    QUALIFY row_number() OVER (PARTITION BY measurement_id ORDER BY last_modified DESC, landed_at DESC) = 1
)
, v AS (SELECT series_id, max(utc_time) AS latest_delivered FROM cur
        WHERE validation_code = 'V' AND utc_time IS NOT NULL GROUP BY series_id)
SELECT c.measurement_id, c.series_id, c.utc_time AS time, v.latest_delivered, c.landed_at
FROM cur c JOIN v ON c.series_id = v.series_id
WHERE c.utc_time IS NOT NULL AND c.validation_code IS DISTINCT FROM 'V' AND c.value IS NOT NULL
  AND c.utc_time < v.latest_delivered
