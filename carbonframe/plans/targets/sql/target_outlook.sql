-- uses: target_baselines
WITH recent AS (
    SELECT * FROM current_totals
    QUALIFY year > max(year) OVER (PARTITION BY actor_id, units, datasource_id) - 10
)
SELECT target_id, units, datasource_id, count(*)::INTEGER AS points,
       greatest(avg(amount) + regr_slope(amount, year) * (target_year - avg(year)), 0) AS projected,
       goal, projected <= goal AS on_track
FROM target_baselines JOIN recent USING (actor_id, units, datasource_id)
WHERE target_value > 0 AND target_value <= 100 AND isfinite(target_value)
GROUP BY target_id, units, datasource_id, target_year, goal
HAVING count(*) >= 3 AND max(year) < target_year
