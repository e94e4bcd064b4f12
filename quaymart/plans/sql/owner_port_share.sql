-- Each port's three leading owners.
WITH facts AS (
    SELECT *, sum(containers_handled) OVER (PARTITION BY port_key) AS port_total
    FROM fact_port_operations WHERE containers_handled > 0
)
SELECT
    port_name,
    ship_owner_id,
    ship_owner_name,
    sum(containers_handled)::BIGINT AS containers,
    round(10000 * containers / port_total) / 100 AS share_pct,
    rank() OVER (PARTITION BY port_name ORDER BY sum(containers_handled) DESC) AS rank
FROM facts JOIN dim_port USING (port_key) JOIN dim_vessel USING (vessel_key) JOIN dim_ship_owner USING (ship_owner_key)
GROUP BY port_name, port_total, ship_owner_id, ship_owner_name
QUALIFY rank <= 3
