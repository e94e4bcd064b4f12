-- The distinct messages with their clean values and faults.
WITH cells AS {{message_cells}}
SELECT * EXCLUDE (object, reasons), if(object IS NULL, 'corrupt_json', reasons) AS reasons
FROM {{distinct_messages}} JOIN {{checked_records}} USING (place)
