-- The natural keys that the sheet describes in more than one way.
WITH records AS {{sheet_records}},
described (place, dimension, natural_key, variant) AS (
    SELECT place, 'dim_ship_owner', ship_owner_id, [ship_owner_name, ship_owner_group] FROM records
    UNION ALL
    SELECT place, 'dim_vessel', imo, [vessel_name, radio_code, vessel_class, loa::VARCHAR, country_code, ship_owner_id]
    FROM records
    UNION ALL
    SELECT place, 'dim_port', port_name, [country_code] FROM records
    UNION ALL
    SELECT place, 'dim_berth', berth_id, [berth_custom_grouping, port_name] FROM records
    UNION ALL
    SELECT place, 'dim_service', service_id, [service_name] FROM records
    UNION ALL
    SELECT place, 'dim_call', call_key::VARCHAR, [call_id, is_specific_call::VARCHAR, call_type] FROM records
    UNION ALL
    SELECT place, 'dim_equipment', eqp_id, [eqp_type, eqp_type_custom, equipment_type] FROM records
),
compared AS (
    SELECT *, first(variant) OVER (PARTITION BY dimension, natural_key ORDER BY place) AS first_variant
    FROM described WHERE natural_key IS NOT NULL
)
SELECT
    dimension,
    natural_key,
    count(DISTINCT variant) AS variants,
    count(*) AS row_count,
    count(*) FILTER (variant IS DISTINCT FROM first_variant) AS differing_rows
FROM compared
GROUP BY dimension, natural_key HAVING variants > 1
