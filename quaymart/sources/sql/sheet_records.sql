-- The sheet's rows with their clean values and faults.
WITH cells AS {{sheet_cells}}
SELECT * FROM {{checked_records}}
