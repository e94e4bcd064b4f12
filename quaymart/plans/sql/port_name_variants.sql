-- The ports whose name another port shares but for case and outer spaces.
WITH ports AS (
    SELECT port_name, lower(trim(port_name, ' ')) AS plain_name, count(fact_key) AS fact_rows
    FROM dim_port LEFT JOIN fact_port_operations USING (port_key) GROUP BY port_name
),
shared_names AS (
    SELECT plain_name, first(port_name ORDER BY fact_rows DESC, port_name) AS main_name
    FROM ports GROUP BY plain_name HAVING count(*) > 1
)
SELECT port_name, fact_rows, main_name FROM ports JOIN shared_names USING (plain_name)
