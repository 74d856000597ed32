-- Distinct duplicate dossiers and whether the registry holds observations for them.
WITH parsed AS (
    SELECT CASE WHEN regexp_full_match(broId, '\s*\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]\s*')
                THEN list_transform(regexp_extract_all(broId, '''([^'']*)''|"([^"]*)"', 0), lambda x: x[2:-2]) END AS ids
    FROM duplicate_sheet
), cur AS (
    SELECT DISTINCT ids[i + 1] AS current_id
    FROM parsed, (SELECT unnest(range(1, CAST(len(ids) AS BIGINT))) AS i)
    WHERE ids IS NOT NULL AND len(ids) > 1
)
SELECT current_id, current_id IN (SELECT gld_bro_id FROM observations) AS has_observations FROM cur
