-- Per table, the rows that repeat a key, and those that repeat a natural key or a call id.
WITH table_rows (table_name, own_key, natural_key) AS (
    SELECT 'dim_date', date_key, full_date::VARCHAR FROM dim_date
    UNION ALL SELECT 'dim_ship_owner', ship_owner_key, ship_owner_id FROM dim_ship_owner
    UNION ALL SELECT 'dim_vessel', vessel_key, imo FROM dim_vessel
    UNION ALL SELECT 'dim_port', port_key, port_name FROM dim_port
    UNION ALL SELECT 'dim_berth', berth_key, berth_id FROM dim_berth
    UNION ALL SELECT 'dim_service', service_key, service_id FROM dim_service
    UNION ALL SELECT 'dim_call', call_key, call_id FROM dim_call
    UNION ALL SELECT 'dim_equipment', equipment_key, eqp_id FROM dim_equipment
    UNION ALL SELECT 'fact_port_operations', fact_key, NULL FROM fact_port_operations
)
SELECT
    table_name,
    row_count,
    row_count - count(DISTINCT own_key) AS clashing_keys,
    count(natural_key) - count(DISTINCT natural_key) AS doubled_members
FROM {{table_sizes}} LEFT JOIN table_rows USING (table_name)
GROUP BY table_name, row_count
