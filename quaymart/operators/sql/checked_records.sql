-- One row per place in `cells`: its clean values, and its faults, which are null for a sound record.
SELECT
    place,
    {{typed_values}},
    string_agg(DISTINCT fault, ',' ORDER BY fault) AS reasons,
    string_agg(field, ',' ORDER BY field) FILTER (fault IS NOT NULL) AS bad_fields
FROM {{judged_cells}}
GROUP BY place
