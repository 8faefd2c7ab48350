-- uses: target_baselines
WITH years AS (
    SELECT *, unnest(generate_series(baseline_year, target_year))::INTEGER AS year
    FROM target_baselines
    WHERE baseline IS NOT NULL
      AND target_value > 0 AND target_value <= 100 AND isfinite(target_value)
      AND target_year::BIGINT - baseline_year BETWEEN 1 AND 100
), path AS (
    SELECT *, (year - baseline_year) / (target_year - baseline_year) AS elapsed,
           baseline * (1 - elapsed * target_value / 100) AS allowed
    FROM years
)
SELECT target_id, units, datasource_id, year, allowed,
       sum(allowed) OVER (PARTITION BY target_id, units, datasource_id ORDER BY year) AS budget,
       amount AS actual
FROM path LEFT JOIN current_totals USING (actor_id, units, datasource_id, year)
