-- Duplicate-sheet lists: the first id is the target, each further id merges into it.
WITH parsed AS (
    SELECT CASE WHEN regexp_full_match(broId, '\s*\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]\s*')
                THEN list_transform(regexp_extract_all(broId, '''([^'']*)''|"([^"]*)"', 0), lambda x: x[2:-2]) END AS ids
    FROM duplicate_sheet
)
SELECT ids[1] AS target_id, ids[i + 1] AS current_id, CAST(i AS INTEGER) AS position
FROM parsed, (SELECT unnest(range(1, CAST(len(ids) AS BIGINT))) AS i)
WHERE ids IS NOT NULL AND len(ids) > 1
