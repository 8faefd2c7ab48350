-- uses: masses, warming_factors
WITH parsed AS (
    SELECT e.id, e.emissions, m.tonnes, if(m.mass IS NULL, NULL, split_part(units, ' ', 2)) AS gas
    FROM emissions e LEFT JOIN masses m ON m.mass = regexp_extract(units, '^([^ ]+) [^ ]+$', 1)
), rated AS (
    SELECT p.*, if(p.gas = 'CO2e', 1, f.factor) AS factor
    FROM parsed p LEFT JOIN warming_factors f ON f.gas = p.gas AND f.gwp_set = 'panel:gwp-b'
)
SELECT id, gas, factor,
       CASE WHEN gas IS NULL THEN 'bad_units' WHEN factor IS NULL THEN 'no_factor'
            WHEN NOT isfinite(emissions) THEN 'bad_value' ELSE 'converted' END AS status,
       CASE WHEN status = 'converted' THEN emissions * tonnes * factor END AS tonnes_co2e
FROM rated
