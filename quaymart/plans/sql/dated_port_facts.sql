-- The facts that find a port and an arrival date.
SELECT * FROM fact_port_operations JOIN dim_port USING (port_key) JOIN dim_date ON date_key = arrival_date_key
