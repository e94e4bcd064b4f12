-- The facts per band of delay weight.
SELECT
    delay_category,
    count(*) AS operation_count,
    round(10000 * count(*) / (SELECT count(delay_weight) FROM fact_port_operations)) / 100 AS percentage
FROM fact_port_operations
JOIN (
    VALUES
        ('Very Low (0.0-0.3)', -1000000, 0.3),
        ('Low (0.3-0.6)', 0.3, 0.6),
        ('Medium (0.6-0.8)', 0.6, 0.8),
        ('High (0.8+)', 0.8, 1000000)
) AS bands (delay_category, low, high) ON delay_weight >= low AND delay_weight < high
GROUP BY delay_category, low
ORDER BY low DESC
