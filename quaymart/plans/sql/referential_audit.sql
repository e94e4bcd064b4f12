-- Null, orphaned and matched rows, and unused members, for each of the twelve foreign keys.
WITH links AS (
    SELECT 'fact_port_operations' AS table_name, unnest([
        'call_key', 'equipment_key', 'vessel_key', 'berth_key', 'service_key', 'port_key',
        'arrival_date_key', 'departure_date_key', 'first_movement_date_key', 'last_movement_date_key'
    ]) AS column_name
    UNION ALL VALUES ('dim_vessel', 'ship_owner_key'), ('dim_berth', 'port_key')
),
uses AS (
    SELECT 'fact_port_operations' AS table_name, column_name, target
    FROM fact_port_operations UNPIVOT INCLUDE NULLS (target FOR column_name IN (COLUMNS('_key$')))
    UNION ALL SELECT 'dim_vessel', 'ship_owner_key', ship_owner_key FROM dim_vessel
    UNION ALL SELECT 'dim_berth', 'port_key', port_key FROM dim_berth
),
member_keys (key_name, target) AS (
    SELECT 'date_key', date_key FROM dim_date
    UNION ALL SELECT 'ship_owner_key', ship_owner_key FROM dim_ship_owner
    UNION ALL SELECT 'vessel_key', vessel_key FROM dim_vessel
    UNION ALL SELECT 'port_key', port_key FROM dim_port
    UNION ALL SELECT 'berth_key', berth_key FROM dim_berth
    UNION ALL SELECT 'service_key', service_key FROM dim_service
    UNION ALL SELECT 'call_key', call_key FROM dim_call
    UNION ALL SELECT 'equipment_key', equipment_key FROM dim_equipment
),
pairs AS (
    FROM (SELECT *, true AS is_use FROM uses)
    FULL JOIN (SELECT *, true AS is_member FROM links JOIN member_keys ON ends_with(column_name, key_name))
    USING (table_name, column_name, target)
)
SELECT
    table_name,
    column_name,
    count(is_use) FILTER (target IS NULL) AS null_rows,
    count(target) FILTER (is_member IS NULL) AS orphan_rows,
    count(is_use) FILTER (is_member) AS matched_rows,
    count(is_member) FILTER (is_use IS NULL) AS unused_members
FROM links LEFT JOIN pairs USING (table_name, column_name)
GROUP BY table_name, column_name
