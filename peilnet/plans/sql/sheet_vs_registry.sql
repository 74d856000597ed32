-- Whether each sheet well name is a registered well's object id, with those ids.
WITH names AS (SELECT DISTINCT putnaam FROM well_sheet WHERE putnaam IS NOT NULL)
SELECT n.putnaam, count(w.bro_id) > 0 AS registered,
       coalesce(list_sort(list(DISTINCT w.bro_id) FILTER (WHERE w.bro_id IS NOT NULL)), []::VARCHAR[]) AS bro_ids
FROM names n LEFT JOIN wells w ON w.object_id_accountable_party = n.putnaam
GROUP BY n.putnaam
