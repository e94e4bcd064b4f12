-- The sheet's records as an empty warehouse judges them.
WITH records AS {{sheet_records}}, held_calls AS (FROM dim_call WHERE false)
SELECT * FROM {{screened_records}}
