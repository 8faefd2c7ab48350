-- uses: current_totals, actor_countries
SELECT country_id, year, units, t.datasource_id,
       (row_number() OVER (league ORDER BY amount DESC, actor_id))::INTEGER AS city_rank,
       actor_id, name, amount, amount / nullif(sum(amount) OVER league, 0) AS share
FROM current_totals t JOIN actor a ON a.id = t.actor_id JOIN actor_countries c ON c.id = a.id
WHERE a.type = 'city'
WINDOW league AS (PARTITION BY country_id, year, units, t.datasource_id)
QUALIFY city_rank <= 10
