-- The mean of each productivity over its positive readings.
SELECT metric, round(100 * sum(reading) / count(reading))::BIGINT / 100 AS value
FROM (
    VALUES
        ('Avg Vessel Gross Productivity', 'vessel_gross_prdvty'),
        ('Avg Vessel Net Productivity', 'vessel_net_prdvty'),
        ('Avg Berth Productivity', 'berth_prdvty')
) AS metrics (metric, measure)
LEFT JOIN (
    FROM fact_port_operations UNPIVOT (reading FOR measure IN (vessel_gross_prdvty, vessel_net_prdvty, berth_prdvty))
    WHERE reading > 0
) USING (measure)
GROUP BY metric
