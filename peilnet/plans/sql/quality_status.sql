-- Quality-control status of each current measurement from its flag.
WITH cur AS (
    SELECT * FROM measurements
    QUALIFY row_number() OVER (PARTITION BY measurement_id ORDER BY last_modified DESC, landed_at DESC) = 1
)
SELECT measurement_id, flag,
       CASE WHEN flag IS NULL THEN 'nogNietBeoordeeld' WHEN flag < 2 THEN 'goedgekeurd' WHEN flag < 5 THEN 'onbeslist'
            WHEN flag < 8 THEN 'afgekeurd' WHEN flag < 100 THEN 'nogNietBeoordeeld' WHEN flag < 200 THEN 'onbekend'
            ELSE 'Invalid value' END AS status_quality_control
FROM cur
