-- uses: leaf_figures
WITH newest AS (
    SELECT * FROM leaf_figures
    QUALIFY year = max(year) OVER (PARTITION BY actor_id, units, datasource_id)
)
SELECT actor_id, units, datasource_id, sector, year, emissions,
       (row_number() OVER by_size)::INTEGER AS sector_rank,
       abs(emissions) / nullif(sum(abs(emissions)) OVER whole, 0) AS share,
       sum(abs(emissions)) OVER by_size / nullif(sum(abs(emissions)) OVER whole, 0)
           AS cumulative_share
FROM newest
WINDOW whole AS (PARTITION BY actor_id, units, datasource_id),
       by_size AS (PARTITION BY actor_id, units, datasource_id ORDER BY abs(emissions) DESC, sector)
