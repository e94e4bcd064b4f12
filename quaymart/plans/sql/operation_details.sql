-- Every fact with the members that its own keys find.
SELECT
    fact_key,
    call_key,
    (SELECT vessel_name FROM dim_vessel WHERE vessel_key = fact.vessel_key) AS vessel_name,
    (SELECT imo FROM dim_vessel WHERE vessel_key = fact.vessel_key) AS imo,
    (SELECT port_name FROM dim_port WHERE port_key = fact.port_key) AS port_name,
    (SELECT berth_id FROM dim_berth WHERE berth_key = fact.berth_key) AS berth_id,
    (SELECT service_name FROM dim_service WHERE service_key = fact.service_key) AS service_name,
    containers_handled,
    operation_time AS operation_hours,
    berth_operation_time AS berth_operation_hours,
    status,
    delay_weight,
    (SELECT full_date FROM dim_date WHERE date_key = fact.arrival_date_key) AS arrival_date
FROM fact_port_operations AS fact
