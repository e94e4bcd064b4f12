-- The next keys for the vessels, berths and equipment that only the sheet knows.
WITH named AS (
    FROM (SELECT place, imo AS dim_vessel, berth_id AS dim_berth, eqp_id AS dim_equipment FROM {{sheet_records}})
    UNPIVOT (natural_key FOR table_name IN (dim_vessel, dim_berth, dim_equipment))
),
highest (table_name, last_key) AS (
    SELECT 'dim_vessel', max(vessel_key) FROM dim_vessel
    UNION ALL SELECT 'dim_berth', max(berth_key) FROM dim_berth
    UNION ALL SELECT 'dim_equipment', max(equipment_key) FROM dim_equipment
)
SELECT
    table_name AS dimension,
    natural_key,
    min(place) AS first_row_no,
    coalesce(last_key, 0) + row_number() OVER (PARTITION BY table_name ORDER BY min(place)) AS member_key
FROM named ANTI JOIN {{stored_table_rows}} USING (table_name, natural_key) JOIN highest USING (table_name)
GROUP BY table_name, natural_key, last_key
