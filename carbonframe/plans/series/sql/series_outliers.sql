-- uses: current_points
WITH centred AS (
    SELECT *, median(amount) OVER w AS median FROM current_points
    WINDOW w AS (PARTITION BY series, actor_id, units, datasource_id)
    QUALIFY count(*) OVER w >= 5
)
SELECT series, id, actor_id, year, amount, median,
       (amount - median) / nullif(median(abs(amount - median)) OVER w, 0) AS score
FROM centred WINDOW w AS (PARTITION BY series, actor_id, units, datasource_id)
QUALIFY abs(score) > 10
