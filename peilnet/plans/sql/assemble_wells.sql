-- Each registered well (first record per id) rebuilt with its tubes ordered by number then uuid.
WITH w AS (
    SELECT * FROM wells QUALIFY row_number() OVER (PARTITION BY bro_id ORDER BY row_ord) = 1
), t AS (
    SELECT gmw_bro_id, list(tube_number ORDER BY tube_number, uuid) AS tube_numbers, count(*) AS n
    FROM (SELECT DISTINCT * FROM tubes) GROUP BY gmw_bro_id
)
SELECT w.bro_id, w.bro_id AS object_id_accountable_party, w.nitg_code, w.well_construction_date, w.delivered_location,
       coalesce(t.n, 0) AS number_of_monitoring_tubes, coalesce(t.tube_numbers, []::BIGINT[]) AS tube_numbers
FROM w LEFT JOIN t ON t.gmw_bro_id = w.bro_id
