-- The berths of the loadable rows with their ports, both as first described, without generated keys.
WITH loadable AS (FROM {{screened_sheet}} WHERE reasons IS NULL),
berth AS (SELECT DISTINCT ON (berth_id) * FROM loadable WHERE berth_id IS NOT NULL ORDER BY place),
port AS (SELECT DISTINCT ON (port_name) * FROM loadable WHERE port_name IS NOT NULL ORDER BY place)
SELECT berth.berth_id, berth.berth_custom_grouping, port_name, port.country_code AS port_country_code
FROM berth LEFT JOIN port USING (port_name)
