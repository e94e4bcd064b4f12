-- The rows in `table_rows` of each of the nine tables, zeros too.
SELECT table_name, count(table_rows.table_name) AS row_count
FROM unnest([
    'dim_date', 'dim_ship_owner', 'dim_vessel', 'dim_port', 'dim_berth', 'dim_service', 'dim_call', 'dim_equipment',
    'fact_port_operations'
]) AS nine (table_name)
LEFT JOIN table_rows USING (table_name)
GROUP BY table_name
