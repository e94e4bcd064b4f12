-- The messages as the stored warehouse judges them.
WITH records AS {{message_records}}, held_calls AS (FROM dim_call)
SELECT * FROM {{screened_records}}
