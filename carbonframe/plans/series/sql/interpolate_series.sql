-- uses: current_points
WITH gaps AS (
    SELECT *, lead(year) OVER w AS next_year, lead(amount) OVER w AS next_amount
    FROM current_points
    WINDOW w AS (PARTITION BY series, actor_id, units, datasource_id ORDER BY year)
    QUALIFY next_year - year BETWEEN 2 AND 10
)
SELECT series, actor_id, units, datasource_id, year, amount, false AS filled FROM current_points
UNION ALL
SELECT series, actor_id, units, datasource_id, missing::INTEGER,
       amount + (next_amount - amount) * (missing - year) / (next_year - year), true
FROM (SELECT *, unnest(range(year + 1, next_year)) AS missing FROM gaps)
