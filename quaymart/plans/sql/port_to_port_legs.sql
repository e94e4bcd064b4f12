-- The legs between each ordered pair of ports.
WITH moves AS (
    SELECT
        vessel_key,
        lag(port_name) OVER voyage AS from_port,
        port_name AS to_port,
        arrival.full_date - lag(departure.full_date) OVER voyage AS gap
    FROM {{first_facts}}
    JOIN dim_port USING (port_key)
    JOIN dim_date AS arrival ON arrival.date_key = arrival_date_key
    LEFT JOIN dim_date AS departure ON departure.date_key = departure_date_key
    WHERE vessel_key IS NOT NULL
    WINDOW voyage AS (PARTITION BY vessel_key ORDER BY arrival.full_date, call_key)
)
SELECT
    from_port,
    to_port,
    count(*) AS legs,
    count(DISTINCT vessel_key) AS vessels,
    round(100 * sum(gap) / count(gap))::BIGINT / 100 AS avg_days_between
FROM moves WHERE from_port != to_port
GROUP BY ALL
