-- `records`, with a conflict as the fault of the calls that claim an id of `held_calls` or of an earlier call.
WITH claims AS (
    SELECT DISTINCT ON (call_key) call_key, call_id, place
    FROM records ANTI JOIN held_calls USING (call_key)
    WHERE reasons IS NULL
    ORDER BY place
),
lost AS (
    SELECT call_key, true AS has_lost
    FROM claims AS own
    WHERE EXISTS (FROM held_calls WHERE held_calls.call_id = own.call_id)
        OR EXISTS (FROM claims AS rival WHERE rival.call_id = own.call_id AND rival.place < own.place)
)
SELECT records.* REPLACE (
    coalesce(reasons, if(has_lost, 'call_id_conflict', NULL)) AS reasons,
    coalesce(bad_fields, if(has_lost, 'call_id', NULL)) AS bad_fields
)
FROM records LEFT JOIN lost USING (call_key)
