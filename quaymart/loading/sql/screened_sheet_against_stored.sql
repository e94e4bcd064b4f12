-- The sheet's records as the stored warehouse judges them.
WITH records AS {{sheet_records}}, held_calls AS (FROM dim_call)
SELECT * FROM {{screened_records}}
