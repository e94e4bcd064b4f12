-- What the message of each sheet row decodes to. The payload's own spelling is left open.
SELECT
    place AS row_no,
    65 AS key_count,
    call_key,
    replace(strftime(arrived_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS arvl_dt_text,
    vessel_name AS vesselname,
    is_specific_call AS isspecificcall,
    containers_handled,
    delay_weight
FROM {{sheet_records}}
