-- Per merge target: duplicates, those with observations, and addition tasks that must move.
WITH parsed AS (
    SELECT CASE WHEN regexp_full_match(broId, '\s*\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]\s*')
                THEN list_transform(regexp_extract_all(broId, '''([^'']*)''|"([^"]*)"', 0), lambda x: x[2:-2]) END AS ids
    FROM duplicate_sheet
), pairs AS (
    SELECT DISTINCT ids[1] AS target_id, ids[i + 1] AS current_id
    FROM parsed, (SELECT unnest(range(1, CAST(len(ids) AS BIGINT))) AS i)
    WHERE ids IS NOT NULL AND len(ids) > 1
), flagged AS (
    SELECT *, current_id IN (SELECT gld_bro_id FROM observations) AS obs FROM pairs
)
SELECT f.target_id, count(DISTINCT f.current_id) AS duplicates,
       count(DISTINCT f.current_id) FILTER (WHERE f.obs) AS with_observations,
       count(DISTINCT t.uuid) AS addition_tasks
FROM flagged f
LEFT JOIN upload_tasks t ON f.obs AND t.registration_type = 'GLD_Addition' AND t.bro_id = f.current_id
GROUP BY f.target_id
