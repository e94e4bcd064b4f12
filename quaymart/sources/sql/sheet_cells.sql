-- Every cell of the sheet as text. Its place is its row number.
SELECT row_no AS place, field, cell
FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM operation_sheet)
UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (row_no))))
