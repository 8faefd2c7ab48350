-- uses: current_totals
SELECT t.*, (t.amount - b.amount) / nullif(b.amount, 0) AS growth,
       avg(e.amount) FILTER (e.year > t.year - 5) AS mean_5y,
       (count(*) FILTER (e.year > t.year - 5))::INTEGER AS years_5y, sum(e.amount) AS cumulative
FROM current_totals t
JOIN current_totals e USING (actor_id, units, datasource_id)
LEFT JOIN current_totals b ON b.actor_id = t.actor_id AND b.units = t.units
     AND b.datasource_id = t.datasource_id AND b.year = t.year - 1
WHERE e.year <= t.year
GROUP BY ALL
