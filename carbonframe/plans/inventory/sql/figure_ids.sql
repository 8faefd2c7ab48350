SELECT id, concat_ws(':', datasource_id, actor_id, year, sector, units) AS figure_id FROM emissions
