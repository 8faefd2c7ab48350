-- uses: leaf_figures, sector_ancestors
SELECT actor_id, year, units, datasource_id,
       sum(emissions) FILTER (land.id IS NULL) AS excluding_land,
       sum(emissions) FILTER (land.id IS NOT NULL) AS land_use,
       sum(emissions) AS including_land, count(*) AS leaves
FROM leaf_figures f
LEFT JOIN sector_ancestors land ON land.id = f.sector AND land.ancestor_id = 'LAND'
GROUP BY ALL
