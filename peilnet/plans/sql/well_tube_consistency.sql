-- Registered wells against their tube records and monitored locations.
WITH ids AS (SELECT bro_id AS id FROM wells UNION SELECT gmw_bro_id FROM tubes),
t AS (SELECT gmw_bro_id, count(*) AS n, count(DISTINCT tube_number) AS d, max(tube_number) AS mx FROM tubes GROUP BY gmw_bro_id),
l AS (SELECT regexp_extract(code, '^(.+)-[0-9]{3}$', 1) AS id, count(*) AS n FROM locations
      WHERE regexp_full_match(code, '.+-[0-9]{3}') GROUP BY 1)
SELECT ids.id AS gmw_bro_id, ids.id IN (SELECT bro_id FROM wells) AS known,
       coalesce(t.n, 0) AS tube_records, coalesce(t.d, 0) AS distinct_tube_numbers, t.mx AS max_tube_number,
       coalesce(l.n, 0) AS locations
FROM ids LEFT JOIN t ON t.gmw_bro_id = ids.id LEFT JOIN l ON l.id = ids.id
