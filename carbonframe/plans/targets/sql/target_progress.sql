-- uses: target_baselines
SELECT target_id, actor_id, units, datasource_id, baseline, goal, max(year) AS latest_year,
       arg_max(amount, year) AS latest, (baseline - latest) / nullif(baseline - goal, 0) AS progress
FROM target_baselines LEFT JOIN current_totals USING (actor_id, units, datasource_id)
WHERE isfinite(target_value)
GROUP BY target_id, actor_id, units, datasource_id, baseline, goal
