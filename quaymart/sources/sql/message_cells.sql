-- Every cell of every message as text.
SELECT * FROM (SELECT place, {{json_cells}} FROM {{distinct_messages}})
UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (place))))
