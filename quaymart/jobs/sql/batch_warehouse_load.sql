-- The facts that the sheet gives an empty warehouse, without their generated key.
WITH loadable AS (FROM {{screened_sheet}} WHERE reasons IS NULL),
calls AS (SELECT DISTINCT ON (call_key) call_key, call_id FROM loadable WHERE call_key IS NOT NULL ORDER BY place),
vessels AS (
    SELECT DISTINCT ON (imo) imo, vessel_name, ship_owner_id FROM loadable WHERE imo IS NOT NULL ORDER BY place
)
SELECT * FROM {{named_facts}}
