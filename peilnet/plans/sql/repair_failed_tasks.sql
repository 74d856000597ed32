-- Failed tasks repaired by the order, date and duplicate rules, with the rules that fired.
WITH f AS (
    SELECT *,
           coalesce(contains(bro_errors, 'mag niet voor de laatst geregistreerde gebeurtenis'), false) AS r_order,
           coalesce(contains(bro_errors, 'moet liggen na of op de inrichtingsdatum')
                    AND len(regexp_extract_all(bro_errors, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) >= 2, false) AS r_date,
           coalesce(contains(bro_errors, 'Dit brondocument is al eerder via het bronhouderportaal aangeleverd aan de BRO'), false) AS r_dup,
           regexp_extract_all(bro_errors, '[0-9]{4}-[0-9]{2}-[0-9]{2}')[2] AS second_date
    FROM upload_tasks WHERE status = 'FAILED'
)
SELECT uuid,
       list_filter([CASE WHEN r_order THEN 'order' END, CASE WHEN r_date THEN 'date' END,
                    CASE WHEN r_dup THEN 'duplicate' END], lambda x: x IS NOT NULL) AS rules,
       CASE WHEN r_order THEN 'insert' ELSE request_type END AS request_type,
       CASE WHEN r_order THEN 'eigenCorrectie'
            WHEN json_exists(metadata, '$.correctionReason') THEN json_extract_string(metadata, '$.correctionReason')
            ELSE json_extract_string(metadata, '$.correction_reason') END AS correction_reason,
       CASE WHEN r_date THEN second_date
            WHEN json_exists(sourcedocument_data, '$.eventDate') THEN json_extract_string(sourcedocument_data, '$.eventDate')
            ELSE json_extract_string(sourcedocument_data, '$.event_date') END AS event_date,
       CASE WHEN r_dup THEN 'COMPLETED' ELSE status END AS status,
       CASE WHEN r_dup THEN 100.0 ELSE progress END AS progress,
       CASE WHEN r_dup THEN '' ELSE log END AS log
FROM f WHERE r_order OR r_date OR r_dup
