-- One row per call.
WITH totals AS (
    SELECT
        call_key,
        count(*) AS fact_rows,
        count(DISTINCT equipment_key) AS equipment_units,
        sum(eqp_operating_time)::DOUBLE AS equipment_hours,
        count(*) FILTER (status = 'delayed') > 0 AS is_delayed
    FROM fact_port_operations GROUP BY call_key
)
SELECT
    call_key,
    call_id,
    call_type,
    imo,
    port_name,
    full_date AS arrival_date,
    containers_handled AS containers,
    duration_in_hours AS turnaround_hours,
    totals.* EXCLUDE (call_key)
FROM {{first_facts}}
JOIN totals USING (call_key)
LEFT JOIN dim_call USING (call_key)
LEFT JOIN dim_vessel USING (vessel_key)
LEFT JOIN dim_port USING (port_key)
LEFT JOIN dim_date ON date_key = arrival_date_key
