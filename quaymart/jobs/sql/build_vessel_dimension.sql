-- The vessels of the loadable rows with their owners, both as first described, without generated keys.
WITH loadable AS (FROM {{screened_sheet}} WHERE reasons IS NULL),
vessel AS (SELECT DISTINCT ON (imo) * FROM loadable WHERE imo IS NOT NULL ORDER BY place),
owner AS (SELECT DISTINCT ON (ship_owner_id) * FROM loadable WHERE ship_owner_id IS NOT NULL ORDER BY place)
SELECT
    vessel.imo,
    vessel.vessel_name,
    vessel.radio_code,
    vessel.vessel_class,
    vessel.loa,
    vessel.country_code,
    ship_owner_id,
    owner.ship_owner_name,
    owner.ship_owner_group
FROM vessel LEFT JOIN owner USING (ship_owner_id)
