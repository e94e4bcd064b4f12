-- Each vessel's message with the latest arrival.
SELECT imo, place AS msg_offset, arrived_at, departed_at, call_key, vessel_name, port_name, berth_id, status
FROM {{message_records}} WHERE imo IS NOT NULL AND arrived_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY imo ORDER BY arrived_at DESC, place DESC) = 1
