-- The sheet rows that an empty warehouse refuses.
SELECT place AS row_no, reasons, bad_fields FROM {{screened_sheet}} WHERE reasons IS NOT NULL
