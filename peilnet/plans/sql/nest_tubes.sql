-- Stored tubes with cables sorted by number, electrodes sorted by number, no cables as null, counts.
WITH t AS (SELECT DISTINCT * FROM tubes), nested AS (
    SELECT uuid, gmw_bro_id, tube_number,
           CASE WHEN geo_ohm_cables IS NOT NULL AND len(geo_ohm_cables) > 0 THEN
               list_transform(list_sort(geo_ohm_cables), lambda c: {'cable_number': c.cable_number,
                   'electrodes': coalesce(list_sort(c.electrodes), [])})
           END AS geo_ohm_cables
    FROM t
)
SELECT uuid, gmw_bro_id, tube_number, CAST(coalesce(len(geo_ohm_cables), 0) AS BIGINT) AS cable_count,
       CAST(coalesce(list_sum(list_transform(geo_ohm_cables, lambda c: len(c.electrodes))), 0) AS BIGINT) AS electrode_count,
       geo_ohm_cables
FROM nested
