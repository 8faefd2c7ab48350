WITH newest AS (
    SELECT * FROM annual_series WHERE isfinite(amount)
    QUALIFY row_number() OVER (
        PARTITION BY actor_id, series ORDER BY year DESC, created_at DESC, id DESC) = 1
), pledged AS (
    SELECT actor_id, string_agg(id, ',' ORDER BY target_year, id) AS ids FROM targets GROUP BY ALL
)
SELECT a.id, a.name, a.type, parent.name AS parent_name, t.year AS total_year, t.amount AS total,
       t.units AS total_units, t.datasource_id AS total_source, p.amount AS population,
       coalesce(g.ids, '') AS target_ids
FROM actor a
LEFT JOIN actor parent ON parent.id = a.is_part_of
LEFT JOIN newest t ON t.actor_id = a.id AND t.series = 'emissionstotalexlulucf'
LEFT JOIN newest p ON p.actor_id = a.id AND p.series = 'population'
LEFT JOIN pledged g ON g.actor_id = a.id
