-- Move-sheet rows for GMW wells whose internal id ends in -1, that suffix stripped once.
SELECT regexp_replace(internal_id, '-1$', '') AS internal_id, gmw, old_date, new_date
FROM move_sheet
WHERE starts_with(gmw, 'GMW') AND ends_with(internal_id, '-1')
