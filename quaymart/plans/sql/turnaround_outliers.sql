-- The calls that stay longer than their port's upper fence.
WITH calls AS (
    SELECT call_key, port_name, duration_in_hours AS turnaround_hours
    FROM {{first_facts}} JOIN dim_port USING (port_key)
    WHERE duration_in_hours IS NOT NULL
),
fences AS (
    SELECT
        port_name,
        list(turnaround_hours ORDER BY turnaround_hours) AS ascending,
        ascending[ceil(count(*) / 4)::BIGINT] AS q1,
        ascending[ceil(3 * count(*) / 4)::BIGINT] AS q3,
        q3 + 1.5 * (q3 - q1) AS fence
    FROM calls GROUP BY port_name
)
SELECT calls.*, fence::DOUBLE AS upper_fence FROM calls JOIN fences USING (port_name) WHERE turnaround_hours > fence
