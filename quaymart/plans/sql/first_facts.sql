-- Each call's fact with the lowest key.
SELECT DISTINCT ON (call_key) * FROM fact_port_operations ORDER BY fact_key
