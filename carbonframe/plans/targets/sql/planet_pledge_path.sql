-- uses: preferred_source_series
WITH known AS (
    SELECT actor_id, year, tonnes_co2e AS tonnes FROM preferred_source_series
    WHERE year <= 2023 AND actor_id IN (SELECT id FROM actor WHERE type IN ('country', 'territory'))
), corners AS (
    SELECT actor_id, max(year) AS year, arg_max(tonnes, year) AS tonnes FROM known GROUP BY actor_id
    UNION ALL
    SELECT t.actor_id, target_year, tonnes * (1 - target_value / 100)
    FROM targets t JOIN known k ON k.actor_id = t.actor_id AND k.year = baseline_year
    WHERE target_value > 0 AND target_value <= 100 AND target_year > 2023
    QUALIFY row_number() OVER (PARTITION BY t.actor_id, target_year
                               ORDER BY created_at DESC, id DESC) = 1
), around AS (
    SELECT y, count(*) > 1 AS pledges, arg_min(tonnes, year) AS start,
           max({'year': year, 'tonnes': tonnes}) FILTER (year <= y) AS a,
           min({'year': year, 'tonnes': tonnes}) FILTER (year > y) AS b
    FROM corners, range(2024, 2051) years(y) GROUP BY actor_id, y
)
SELECT y::INTEGER AS year, count(*) AS actors, count(*) FILTER (pledges) AS pledging,
       sum(start) AS unchanged,
       sum(a.tonnes + coalesce((b.tonnes - a.tonnes) * (y - a.year) / (b.year - a.year), 0))
           AS pledged,
       sum(pledged) OVER (ORDER BY y) AS cumulative
FROM around GROUP BY y
