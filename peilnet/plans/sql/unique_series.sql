-- Locations and level types (28, 911) that have exactly one series.
SELECT l.code, s.observation_type, min(s.series_id) AS series_id
FROM timeseries s JOIN locations l ON s.location_code = l.code
WHERE s.observation_type IN (28, 911)
GROUP BY l.code, s.observation_type
HAVING count(*) = 1
