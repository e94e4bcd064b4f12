-- The owners, ports, services and equipment of the loadable rows, without generated keys.
WITH loadable AS (FROM {{screened_sheet}} WHERE reasons IS NULL),
described (place, dimension, natural_key, attribute_1, attribute_2, attribute_3) AS (
    SELECT place, 'dim_equipment', eqp_id, eqp_type, eqp_type_custom, equipment_type FROM loadable
    UNION ALL SELECT place, 'dim_ship_owner', ship_owner_id, ship_owner_name, ship_owner_group, NULL FROM loadable
    UNION ALL SELECT place, 'dim_port', port_name, country_code, NULL, NULL FROM loadable
    UNION ALL SELECT place, 'dim_service', service_id, service_name, NULL, NULL FROM loadable
)
SELECT DISTINCT ON (dimension, natural_key) * EXCLUDE (place)
FROM described WHERE natural_key IS NOT NULL ORDER BY place
