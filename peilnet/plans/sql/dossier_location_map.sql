-- Each dossier id named in location metadata with its location, well, tube and sharing count.
WITH named AS (
    SELECT code, json_extract_string(extra_metadata, '$.bro.broid_gld_imbro') AS gld_bro_id FROM locations
    WHERE json_extract_string(extra_metadata, '$.bro.broid_gld_imbro') IS NOT NULL
)
SELECT code, gld_bro_id,
       CASE WHEN regexp_full_match(code, 'GMW[0-9]{12}-[0-9]{3}') THEN regexp_extract(code, '^(GMW[0-9]{12})', 1) END AS gmw_bro_id,
       CASE WHEN regexp_full_match(code, 'GMW[0-9]{12}-[0-9]{3}') THEN CAST(right(code, 3) AS BIGINT) END AS tube_number,
       count(*) OVER (PARTITION BY gld_bro_id) AS locations_for_dossier
FROM named
