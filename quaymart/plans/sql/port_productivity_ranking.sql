-- All ports ranked by their rounded mean berth productivity.
WITH ports AS (
    SELECT
        port_name,
        count(DISTINCT call_key) AS calls,
        round(100 * sum(berth_prdvty) / count(berth_prdvty))::BIGINT / 100 AS avg_berth_productivity,
        round(100 * sum(vessel_gross_prdvty) / count(vessel_gross_prdvty))::BIGINT / 100 AS avg_vessel_productivity
    FROM fact_port_operations JOIN dim_port USING (port_key)
    GROUP BY port_name
)
SELECT rank() OVER (ORDER BY avg_berth_productivity DESC NULLS FIRST) AS rank, * FROM ports
ORDER BY rank, port_name
