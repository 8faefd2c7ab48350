SELECT datasource_id AS gwp_set, gas_id AS gas, arg_max(gwp100, id) AS factor
FROM gwp WHERE isfinite(gwp100) AND datasource_id IS NOT NULL GROUP BY ALL
