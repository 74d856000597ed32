-- Failed tasks counted per repair rule fired (a task may count under several), and those firing none.
WITH f AS (
    SELECT coalesce(contains(bro_errors, 'mag niet voor de laatst geregistreerde gebeurtenis'), false) AS r_order,
           coalesce(contains(bro_errors, 'moet liggen na of op de inrichtingsdatum')
                    AND len(regexp_extract_all(bro_errors, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) >= 2, false) AS r_date,
           coalesce(contains(bro_errors, 'Dit brondocument is al eerder via het bronhouderportaal aangeleverd aan de BRO'), false) AS r_dup
    FROM upload_tasks WHERE status = 'FAILED'
)
SELECT 'order' AS rule, count(*) FILTER (WHERE r_order) AS tasks FROM f
UNION ALL SELECT 'date', count(*) FILTER (WHERE r_date) FROM f
UNION ALL SELECT 'duplicate', count(*) FILTER (WHERE r_dup) FROM f
UNION ALL SELECT 'none', count(*) FILTER (WHERE NOT (r_order OR r_date OR r_dup)) FROM f
