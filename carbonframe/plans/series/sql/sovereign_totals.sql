-- uses: current_totals
SELECT s.id AS sovereign_id, year, units, t.datasource_id,
       sum(amount) FILTER (a.type = 'country') AS own_amount,
       sum(amount) FILTER (a.type = 'territory') AS territory_amount,
       count(*) FILTER (a.type = 'territory') AS territories, sum(amount) AS combined
FROM current_totals t
JOIN actor a ON a.id = t.actor_id
JOIN actor s ON s.type = 'country' AND s.id = if(a.type = 'territory', a.sovereign_code, a.id)
GROUP BY ALL
