-- Dossier id and censoring limits of each location whose metadata names a dossier.
SELECT code,
       json_extract_string(extra_metadata, '$.bro.broid_gld_imbro') AS gld_bro_id,
       TRY_CAST(json_extract(extra_metadata, '$.bro.temporal_data[0].referenceLevel') AS DOUBLE) AS upper_limit,
       TRY_CAST(json_extract(extra_metadata, '$.bro.filterBottomDepth') AS DOUBLE) AS lower_limit
FROM locations
WHERE json_extract_string(extra_metadata, '$.bro.broid_gld_imbro') IS NOT NULL
