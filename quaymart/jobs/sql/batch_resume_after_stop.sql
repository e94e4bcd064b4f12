-- The tables of an undisturbed load, and the facts that find a member of each.
WITH loadable AS (FROM {{screened_sheet}} WHERE reasons IS NULL), table_rows AS {{new_table_rows}},
links AS (
    SELECT
        count(arrived_at) AS dim_date,
        count(vessels.ship_owner_id) AS dim_ship_owner,
        count(imo) AS dim_vessel,
        count(port_name) AS dim_port,
        count(berth_id) AS dim_berth,
        count(service_id) AS dim_service,
        count(*) AS dim_call,
        count(eqp_id) AS dim_equipment,
        count(*) AS fact_port_operations
    FROM loadable
    LEFT JOIN (SELECT DISTINCT ON (imo) imo, ship_owner_id FROM loadable ORDER BY place) AS vessels USING (imo)
)
SELECT table_name, row_count, row_count AS distinct_keys, linked_facts
FROM {{table_sizes}} JOIN (FROM links UNPIVOT (linked_facts FOR table_name IN (COLUMNS(*)))) USING (table_name)
