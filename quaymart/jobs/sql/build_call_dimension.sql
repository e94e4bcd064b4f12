-- The calls of the loadable rows, as first described.
SELECT DISTINCT ON (call_key) call_key, call_id, is_specific_call, call_type
FROM {{screened_sheet}} WHERE reasons IS NULL ORDER BY place
