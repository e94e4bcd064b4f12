-- One row for each stored member, with its natural key, and for each stored fact.
SELECT 'dim_date' AS table_name, full_date::VARCHAR AS natural_key FROM dim_date
UNION ALL SELECT 'dim_ship_owner', ship_owner_id FROM dim_ship_owner
UNION ALL SELECT 'dim_vessel', imo FROM dim_vessel
UNION ALL SELECT 'dim_port', port_name FROM dim_port
UNION ALL SELECT 'dim_berth', berth_id FROM dim_berth
UNION ALL SELECT 'dim_service', service_id FROM dim_service
UNION ALL SELECT 'dim_call', call_key::VARCHAR FROM dim_call
UNION ALL SELECT 'dim_equipment', eqp_id FROM dim_equipment
UNION ALL SELECT 'fact_port_operations', NULL FROM fact_port_operations
