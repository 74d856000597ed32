-- Sheet construction dates as document text: null is empty, the date part before T or a space.
SELECT row_ord, coalesce(regexp_extract(inrichtingsdatum, '^([^T ]*)', 1), '') AS well_construction_date
FROM well_sheet
