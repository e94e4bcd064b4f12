-- Traffic, hours and productivity per port of the fact and berth.
SELECT
    port_name,
    berth_id,
    berth_custom_grouping,
    count(DISTINCT call_key) AS calls,
    sum(containers_handled)::BIGINT AS containers,
    round(100 * sum(berth_operation_time) / count(berth_operation_time))::BIGINT / 100 AS avg_berth_hours,
    round(100 * sum(berth_prdvty) / count(berth_prdvty))::BIGINT / 100 AS avg_berth_productivity
FROM fact_port_operations JOIN dim_port USING (port_key) JOIN dim_berth USING (berth_key)
GROUP BY ALL
ORDER BY containers DESC NULLS FIRST, port_name, berth_id
