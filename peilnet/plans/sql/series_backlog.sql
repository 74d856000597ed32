-- Per series: pending, delivered and null-valued current measurements and the pending time range.
WITH cur AS (
    SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                   THEN try_strptime(time, '%Y-%m-%dT%H:%M:%SZ') END AS utc_time
    FROM measurements
    QUALIFY row_number() OVER (PARTITION BY measurement_id ORDER BY last_modified DESC, landed_at DESC) = 1
)
, agg AS (
    SELECT series_id,
           count(*) FILTER (WHERE validation_code IS DISTINCT FROM 'V' AND value IS NOT NULL) AS pending,
           count(*) FILTER (WHERE validation_code = 'V') AS delivered,
           count(*) FILTER (WHERE value IS NULL) AS null_values,
           min(utc_time) FILTER (WHERE validation_code IS DISTINCT FROM 'V' AND value IS NOT NULL) AS oldest_pending,
           max(utc_time) FILTER (WHERE validation_code IS DISTINCT FROM 'V' AND value IS NOT NULL) AS newest_pending
    FROM cur GROUP BY series_id
)
SELECT s.series_id, coalesce(a.pending, 0) AS pending, coalesce(a.delivered, 0) AS delivered,
       coalesce(a.null_values, 0) AS null_values, a.oldest_pending, a.newest_pending
FROM (SELECT DISTINCT series_id FROM timeseries) s LEFT JOIN agg a ON a.series_id = s.series_id
