-- The records of the sheet and of the feed that have each fault in each field.
WITH messages AS {{distinct_messages}},
faults (source, field, fault, place) AS (
    SELECT 'sheet', field, fault, place FROM (WITH cells AS {{sheet_cells}} FROM {{judged_cells}})
    UNION ALL
    SELECT 'feed', field, fault, place FROM (WITH cells AS {{message_cells}} FROM {{judged_cells}})
    WHERE place IN (SELECT place FROM messages WHERE object IS NOT NULL)
    UNION ALL
    SELECT 'feed', 'payload', 'corrupt_json', place FROM messages WHERE object IS NULL
)
SELECT source, field, fault, count(*) AS records, min(place) AS first_example
FROM faults WHERE fault IS NOT NULL
GROUP BY ALL
