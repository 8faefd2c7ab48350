WITH judged AS (
    SELECT *,
           NOT (target_value > 0 AND target_value <= 100 AND isfinite(target_value)) AS value_range,
           target_year::BIGINT - baseline_year NOT BETWEEN 1 AND 100 AS year_span,
           row_number() OVER (PARTITION BY actor_id, baseline_year, target_year
                              ORDER BY created_at DESC, id DESC) > 1 AS superseded
    FROM targets
), sound AS (
    SELECT * FROM judged WHERE NOT (value_range OR year_span OR superseded)
)
SELECT id AS target_id, actor_id, 'value_range' AS rule FROM judged WHERE value_range
UNION ALL SELECT id, actor_id, 'year_span' FROM judged WHERE year_span
UNION ALL SELECT id, actor_id, 'superseded' FROM judged WHERE superseded
UNION ALL
SELECT t.id, t.actor_id, 'no_baseline' FROM targets t
ANTI JOIN annual_series s ON s.actor_id = t.actor_id AND s.year = t.baseline_year
     AND s.series = 'emissionstotalexlulucf' AND isfinite(s.amount)
UNION ALL
SELECT t.id, t.actor_id, 'backslide' FROM sound t
SEMI JOIN sound e ON e.actor_id = t.actor_id AND e.baseline_year = t.baseline_year
     AND e.target_year < t.target_year AND e.target_value > t.target_value
