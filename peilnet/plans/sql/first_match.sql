-- The first registry record per well id by landing order.
SELECT bro_id, arg_min(uuid, row_ord) AS uuid, min(row_ord) AS row_ord FROM wells GROUP BY bro_id
