-- Each registered tube and its well with every event up to 2025-12-31 applied, the latest value of each field last.
WITH e AS (SELECT DISTINCT * FROM well_events WHERE event_date <= '2025-12-31'),
w AS (SELECT * FROM wells QUALIFY row_number() OVER (PARTITION BY bro_id ORDER BY row_ord) = 1),
t AS (SELECT * FROM tubes QUALIFY row_number() OVER (PARTITION BY uuid) = 1)
SELECT t.uuid, t.gmw_bro_id, t.tube_number,
       coalesce((SELECT last(e.owner ORDER BY event_date, event_id, line) FROM e
                 WHERE e.gmw_bro_id = w.bro_id AND e.owner IS NOT NULL), w.owner) AS owner,
       coalesce((SELECT last(e.maintenance_responsible_party ORDER BY event_date, event_id, line) FROM e
                 WHERE e.gmw_bro_id = w.bro_id AND e.maintenance_responsible_party IS NOT NULL),
                w.maintenance_responsible_party) AS maintenance_responsible_party,
       coalesce((SELECT last(e.well_head_protector ORDER BY event_date, event_id, line) FROM e
                 WHERE e.gmw_bro_id = w.bro_id AND e.well_head_protector IS NOT NULL), w.well_head_protector) AS well_head_protector,
       coalesce((SELECT last(e.ground_level_position ORDER BY event_date, event_id, line) FROM e
                 WHERE e.gmw_bro_id = w.bro_id AND e.ground_level_position IS NOT NULL), w.ground_level_position) AS ground_level_position,
       coalesce((SELECT last(e.tube_status ORDER BY event_date, event_id, line) FROM e
                 WHERE e.gmw_bro_id = w.bro_id AND e.tube_number = t.tube_number AND e.tube_status IS NOT NULL), t.tube_status) AS tube_status,
       coalesce((SELECT last(e.tube_top_position ORDER BY event_date, event_id, line) FROM e
                 WHERE e.gmw_bro_id = w.bro_id AND e.tube_number = t.tube_number AND e.tube_top_position IS NOT NULL),
                t.tube_top_position) AS tube_top_position,
       EXISTS (SELECT 1 FROM e WHERE e.gmw_bro_id = w.bro_id AND event_type = 'GMW_Removal') AS removed,
       (SELECT max(event_date) FROM e WHERE e.gmw_bro_id = w.bro_id) AS last_event
FROM t JOIN w ON w.bro_id = t.gmw_bro_id
