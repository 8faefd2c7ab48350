-- uses: current_totals, masses
WITH chosen AS (
    SELECT actor_id, year, datasource_id, amount * tonnes AS tonnes_co2e,
           count(DISTINCT datasource_id) OVER (PARTITION BY actor_id, year) AS sources
    FROM current_totals t
    JOIN masses ON units = mass || ' CO2e'
    LEFT JOIN datasource d ON d.id = t.datasource_id
    QUALIFY row_number() OVER (PARTITION BY actor_id, year
                               ORDER BY published_date DESC NULLS LAST, datasource_id, units) = 1
)
SELECT *, coalesce(datasource_id <> lag(datasource_id) OVER w, false) AS switched
FROM chosen WINDOW w AS (PARTITION BY actor_id ORDER BY year)
