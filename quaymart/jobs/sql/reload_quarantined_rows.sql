-- The outcome of every correction after the sheet and the feed are loaded. Corrected messages rank after all rows.
WITH sheet AS {{screened_sheet}},
feed AS (
    WITH records AS {{message_records}},
    held_calls AS (SELECT DISTINCT ON (call_key) call_key, call_id FROM sheet WHERE reasons IS NULL ORDER BY place)
    FROM {{screened_records}}
),
earlier AS (
    SELECT 0 AS step, 'sheet' AS source, * FROM sheet
    UNION ALL BY NAME SELECT 1 AS step, 'message' AS source, * FROM feed
),
corrections AS (
    SELECT *, correction_id = max(correction_id) OVER (PARTITION BY source, place) AS is_latest
    FROM (
        SELECT 'sheet' AS source, correction_id, row_no AS place FROM sheet_corrections
        UNION ALL SELECT 'message', correction_id, msg_offset FROM message_corrections
    )
),
corrected_values AS (
    (
        WITH operation_sheet AS (
            SELECT correction_id AS row_no, * EXCLUDE (correction_id, row_no) FROM sheet_corrections
        )
        SELECT 'sheet' AS source, place AS correction_id, * EXCLUDE (place) FROM {{sheet_records}}
    )
    UNION ALL BY NAME
    (
        WITH operation_messages AS (
            SELECT correction_id AS msg_offset, TIMESTAMP '2025-01-01' AS received_at, payload FROM message_corrections
        )
        SELECT 'message' AS source, place AS correction_id, * EXCLUDE (place) FROM {{message_records}}
    )
),
judged AS (
    WITH records AS (
        SELECT row_number() OVER (ORDER BY source DESC, place) AS place, corrected_values.*
        FROM corrections
        SEMI JOIN (FROM earlier WHERE reasons IS NOT NULL) USING (source, place)
        JOIN corrected_values USING (source, correction_id)
        WHERE is_latest
    ),
    held_calls AS (
        SELECT DISTINCT ON (call_key) call_key, call_id FROM earlier WHERE reasons IS NULL ORDER BY step, place
    )
    SELECT 2 AS step, * FROM {{screened_records}}
),
facts AS (FROM (FROM earlier UNION ALL BY NAME FROM judged) WHERE reasons IS NULL),
shown AS (
    SELECT source, correction_id, call_key, first(call_id) OVER (PARTITION BY call_key ORDER BY step, place) AS call_id,
        imo, port_name, arrived_at::DATE AS arrival_date, containers_handled, operation_time,
        count(*) OVER (PARTITION BY call_key) AS call_facts
    FROM facts
)
SELECT source, correction_id,
    CASE WHEN NOT is_latest THEN 'superseded' WHEN step IS NULL THEN 'ignored'
        WHEN reasons IS NULL THEN 'loaded' ELSE 'refused' END AS outcome,
    reasons, shown.* EXCLUDE (source, correction_id)
FROM corrections
LEFT JOIN (SELECT source, correction_id, step, reasons FROM judged) USING (source, correction_id)
LEFT JOIN shown USING (source, correction_id)
