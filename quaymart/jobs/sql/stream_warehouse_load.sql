-- The facts that the messages add to the stored warehouse, without their generated key. Stored members have no
-- place, and come first.
WITH loadable AS (FROM {{screened_messages_against_stored}} WHERE reasons IS NULL),
calls AS (
    SELECT DISTINCT ON (call_key) call_key, call_id
    FROM (FROM dim_call UNION ALL BY NAME FROM loadable)
    ORDER BY place NULLS FIRST
),
vessels AS (
    SELECT DISTINCT ON (imo) imo, vessel_name, ship_owner_id
    FROM (FROM dim_vessel LEFT JOIN dim_ship_owner USING (ship_owner_key) UNION ALL BY NAME FROM loadable)
    ORDER BY place NULLS FIRST
)
SELECT * FROM {{named_facts}}
