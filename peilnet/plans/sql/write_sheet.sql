-- The delete list: every current id of the duplicate sheet, repeats kept.
WITH parsed AS (
    SELECT CASE WHEN regexp_full_match(broId, '\s*\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]\s*')
                THEN list_transform(regexp_extract_all(broId, '''([^'']*)''|"([^"]*)"', 0), lambda x: x[2:-2]) END AS ids
    FROM duplicate_sheet
)
SELECT ids[i + 1] AS broId
FROM parsed, (SELECT unnest(range(1, CAST(len(ids) AS BIGINT))) AS i)
WHERE ids IS NOT NULL AND len(ids) > 1
