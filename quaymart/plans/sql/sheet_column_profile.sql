-- The missing, unusable, usable and distinct cells of each raw column.
SELECT
    field AS column_name,
    count(*) FILTER (is_missing) AS missing_cells,
    count(*) FILTER (NOT is_missing AND clean IS NULL) AS unusable_cells,
    count(clean) AS usable_cells,
    count(DISTINCT clean) AS distinct_values
FROM (VALUES {{field_traits}}) AS fields (field)
LEFT JOIN (WITH cells AS {{sheet_cells}} FROM {{judged_cells}}) USING (field)
GROUP BY field
