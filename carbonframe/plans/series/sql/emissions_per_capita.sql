-- uses: current_totals, current_context
SELECT t.*, p.year AS population_year, p.population, t.amount / p.population AS per_capita
FROM current_totals t
ASOF LEFT JOIN (SELECT * FROM current_context WHERE population > 0) p
    ON p.actor_id = t.actor_id AND t.year >= p.year
