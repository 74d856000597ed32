-- Per series: landing delay of current well-timed measurements in hours, and those over a day late.
WITH cur AS (
    SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                   THEN try_strptime(time, '%Y-%m-%dT%H:%M:%SZ') END AS utc_time
    FROM measurements
    QUALIFY row_number() OVER (PARTITION BY measurement_id ORDER BY last_modified DESC, landed_at DESC) = 1
), lagged AS (
    SELECT series_id, CAST(floor(epoch(landed_at) - epoch(utc_time)) AS BIGINT) AS lag FROM cur WHERE utc_time IS NOT NULL
)
SELECT series_id, count(*) AS measurements, round(avg(lag) / 3600, 6) AS avg_hours, round(max(lag) / 3600, 6) AS max_hours,
       count(*) FILTER (WHERE lag > 86400) AS late_over_day
FROM lagged GROUP BY series_id
