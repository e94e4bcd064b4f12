-- The stored members and those that the messages add, without their keys.
WITH loadable AS (FROM {{screened_messages_against_stored}} WHERE reasons IS NULL),
described (place, dimension, natural_key, member_label, parent_id) AS (
    SELECT place, 'dim_ship_owner', ship_owner_id, ship_owner_name, NULL FROM loadable
    UNION ALL SELECT place, 'dim_vessel', imo, vessel_name, ship_owner_id FROM loadable
    UNION ALL SELECT place, 'dim_port', port_name, country_code, NULL FROM loadable
    UNION ALL SELECT place, 'dim_berth', berth_id, berth_custom_grouping, port_name FROM loadable
    UNION ALL SELECT place, 'dim_service', service_id, service_name, NULL FROM loadable
    UNION ALL SELECT place, 'dim_equipment', eqp_id, eqp_type_custom, NULL FROM loadable
    UNION ALL SELECT NULL, 'dim_ship_owner', ship_owner_id, ship_owner_name, NULL FROM dim_ship_owner
    UNION ALL SELECT NULL, 'dim_vessel', imo, vessel_name, ship_owner_id
        FROM dim_vessel LEFT JOIN dim_ship_owner USING (ship_owner_key)
    UNION ALL SELECT NULL, 'dim_port', port_name, country_code, NULL FROM dim_port
    UNION ALL SELECT NULL, 'dim_berth', berth_id, berth_custom_grouping, port_name
        FROM dim_berth LEFT JOIN dim_port USING (port_key)
    UNION ALL SELECT NULL, 'dim_service', service_id, service_name, NULL FROM dim_service
    UNION ALL SELECT NULL, 'dim_equipment', eqp_id, eqp_type_custom, NULL FROM dim_equipment
)
SELECT DISTINCT ON (dimension, natural_key) dimension, natural_key, place IS NOT NULL AS is_new, member_label, parent_id
FROM described WHERE natural_key IS NOT NULL ORDER BY place NULLS FIRST
