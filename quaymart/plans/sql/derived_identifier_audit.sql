-- The reported ids that are missing or break the naming rules. In Unicode, the upper case of ß is SS.
WITH records AS {{sheet_records}},
identifiers (row_no, field_name, reported, derived) AS (
    SELECT place, 'call_id', call_id, upper(replace(ship_owner_name[:3], 'ß', 'SS')) || '_' || call_key FROM records
    UNION ALL SELECT place, 'radiocode', radio_code, 'RC' || right(imo, 4) FROM records
)
SELECT * FROM identifiers WHERE derived IS NOT NULL AND reported IS DISTINCT FROM derived
