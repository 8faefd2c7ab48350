-- uses: masses
WITH proper AS (
    SELECT mass || ' ' || gas_id AS spelling
    FROM masses, (SELECT gas_id FROM gwp UNION SELECT 'CO2e')
), odd AS (
    SELECT datasource_id, units, count(*) AS row_count FROM emissions
    WHERE units NOT IN (SELECT spelling FROM proper) GROUP BY ALL
)
SELECT datasource_id, units, if(count(spelling) = 1, min(spelling), NULL) AS proposal, row_count
FROM odd LEFT JOIN proper ON lower(replace(spelling, ' ', ''))
    = regexp_replace(lower(translate(units, '₀₁₂₃₄₅₆₇₈₉ ', '0123456789')), '/(yr|year)$', '')
GROUP BY ALL
