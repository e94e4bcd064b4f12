-- Every call's rank by gross productivity, overall and in its port.
SELECT
    call_key,
    port_key,
    vessel_gross_prdvty AS productivity,
    rank() OVER (ORDER BY vessel_gross_prdvty DESC) AS overall_rank,
    if(port_key IS NULL, NULL, rank() OVER (PARTITION BY port_key ORDER BY vessel_gross_prdvty DESC)) AS port_rank
FROM {{first_facts}} WHERE vessel_gross_prdvty > 0
