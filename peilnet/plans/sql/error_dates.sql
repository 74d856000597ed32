-- Every date in each task's registry error text, and the second one.
SELECT uuid, regexp_extract_all(bro_errors, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS dates,
       regexp_extract_all(bro_errors, '[0-9]{4}-[0-9]{2}-[0-9]{2}')[2] AS second_date
FROM upload_tasks WHERE bro_errors IS NOT NULL
