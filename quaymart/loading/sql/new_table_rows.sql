-- One row for each member and fact that the records in `loadable` give an empty warehouse.
SELECT DISTINCT table_name, natural_key
FROM (
    SELECT
        unnest([arrived_at, departed_at, first_moved_at, last_moved_at])::DATE::VARCHAR AS dim_date,
        ship_owner_id AS dim_ship_owner,
        imo AS dim_vessel,
        port_name AS dim_port,
        berth_id AS dim_berth,
        service_id AS dim_service,
        call_key::VARCHAR AS dim_call,
        eqp_id AS dim_equipment,
        place::VARCHAR AS fact_port_operations
    FROM loadable
)
UNPIVOT (natural_key FOR table_name IN (COLUMNS(*)))
