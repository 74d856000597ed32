-- Censoring reason and limit of each current measurement, limits taken from its series' location.
WITH cur AS (
    SELECT * FROM measurements
    QUALIFY row_number() OVER (PARTITION BY measurement_id ORDER BY last_modified DESC, landed_at DESC) = 1
), lim AS (
    SELECT s.series_id,
           TRY_CAST(json_extract(l.extra_metadata, '$.bro.temporal_data[0].referenceLevel') AS DOUBLE) AS upper_limit,
           TRY_CAST(json_extract(l.extra_metadata, '$.bro.filterBottomDepth') AS DOUBLE) AS lower_limit
    FROM timeseries s LEFT JOIN locations l ON s.location_code = l.code
), st AS (
    SELECT c.measurement_id, c.value, c.detection_limit, lim.upper_limit, lim.lower_limit,
           CASE WHEN c.flag IS NULL THEN 'nogNietBeoordeeld' WHEN c.flag < 2 THEN 'goedgekeurd' WHEN c.flag < 5 THEN 'onbeslist'
                WHEN c.flag < 8 THEN 'afgekeurd' WHEN c.flag < 100 THEN 'nogNietBeoordeeld' WHEN c.flag < 200 THEN 'onbekend'
                ELSE 'Invalid value' END AS status
    FROM cur c LEFT JOIN lim ON c.series_id = lim.series_id
), r AS (
    SELECT *, CASE WHEN value IS NOT NULL THEN NULL
                   WHEN status = 'afgekeurd' AND detection_limit = '>' THEN 'groterDanLimietwaarde'
                   WHEN status = 'afgekeurd' AND detection_limit = '<' THEN 'kleinerDanLimietwaarde'
                   ELSE 'onbekend' END AS censor_reason
    FROM st
)
SELECT measurement_id, censor_reason,
       CASE censor_reason WHEN 'groterDanLimietwaarde' THEN upper_limit
                          WHEN 'kleinerDanLimietwaarde' THEN lower_limit END AS censoring_limitvalue
FROM r
