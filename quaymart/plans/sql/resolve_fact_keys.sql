-- The stored keys of the members that each sheet row names.
SELECT
    place AS row_no,
    (SELECT min(equipment_key) FROM dim_equipment WHERE eqp_id = record.eqp_id) AS equipment_key,
    (SELECT min(vessel_key) FROM dim_vessel WHERE imo = record.imo) AS vessel_key,
    (SELECT min(berth_key) FROM dim_berth WHERE berth_id = record.berth_id) AS berth_key,
    (SELECT min(service_key) FROM dim_service WHERE service_id = record.service_id) AS service_key,
    (SELECT min(port_key) FROM dim_port WHERE port_name = record.port_name) AS port_key,
    (SELECT min(date_key) FROM dim_date WHERE full_date = record.arrived_at::DATE) AS arrival_date_key,
    (SELECT min(date_key) FROM dim_date WHERE full_date = record.departed_at::DATE) AS departure_date_key,
    (SELECT min(date_key) FROM dim_date WHERE full_date = record.first_moved_at::DATE) AS first_movement_date_key,
    (SELECT min(date_key) FROM dim_date WHERE full_date = record.last_moved_at::DATE) AS last_movement_date_key,
    EXISTS (FROM dim_call WHERE call_key = record.call_key) AS call_known
FROM {{sheet_records}} AS record
