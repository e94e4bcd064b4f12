-- The records in `loadable`, with the call id from `calls` and the name and owner from `vessels`.
SELECT
    call_key,
    calls.call_id,
    imo,
    vessels.vessel_name,
    vessels.ship_owner_id,
    port_name,
    berth_id,
    service_id,
    eqp_id,
    arrived_at::DATE AS arrival_date,
    departed_at::DATE AS departure_date,
    first_moved_at::DATE AS first_movement_date,
    last_moved_at::DATE AS last_movement_date,
    lean_operation_time, net_operation_time, operation_time, berth_net_operation_time, berth_operation_time,
    duration_in_hours, duration_in_minutes, idle_time_before_ops, idle_time_after_ops, anchorage_time_in_hours,
    anchorage_time_in_day, containers_handled, te_tc20, te_tc40, te_deba, te_emba, te_deba_oog, te_emba_oog,
    eqp_operating_time, eqp_networking_time, operating_time_avg, vessel_gross_prdvty, vessel_net_prdvty,
    berth_prdvty, crane_operating_hours, yard_capacity, current_container_inventory, truck_processing_time,
    damaged_containers, gate_moves, operating_cycles, status, delay_weight, te_gearbox, te_hatch, te_sbb, te_sbtb,
    te_twin_lift
FROM loadable JOIN calls USING (call_key) LEFT JOIN vessels USING (imo)
