-- uses: current_totals
SELECT g.id AS target_id, g.actor_id, baseline_year, target_year, target_value, t.units,
       t.datasource_id, t.amount AS baseline, t.amount * (1 - target_value / 100) AS goal
FROM targets g LEFT JOIN current_totals t ON t.actor_id = g.actor_id AND t.year = g.baseline_year
