-- uses: current_totals
WITH marked AS (
    SELECT *, coalesce(lag(year) OVER w = year - 1 AND lag(amount) OVER w > amount, false) AS fell
    FROM current_totals WINDOW w AS (PARTITION BY actor_id, units, datasource_id ORDER BY year)
), runs AS (
    SELECT *, bool_and(fell) OVER (
        PARTITION BY actor_id, units, datasource_id ORDER BY year DESC) AS in_last_run
    FROM marked
)
SELECT actor_id, units, datasource_id, first(year ORDER BY amount DESC, year) AS peak_year,
       max(amount) AS peak, max(year) AS latest_year, arg_max(amount, year) AS latest,
       CASE WHEN peak > 0 THEN (peak - latest) / peak END AS fall,
       (count(*) FILTER (in_last_run))::INTEGER AS declining_years
FROM runs GROUP BY actor_id, units, datasource_id
