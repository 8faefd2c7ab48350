-- uses: current_emissions
WITH lines AS (
    SELECT actor_id, sector, units, datasource_id,
           map_from_entries(list((year, emissions))) AS cells,
           count(*) FILTER (year NOT BETWEEN 1990 AND 2023) AS other_years
    FROM current_emissions GROUP BY ALL
)
SELECT actor_id, sector, units, datasource_id,
       cells[1990] AS y1990, cells[1991] AS y1991, cells[1992] AS y1992, cells[1993] AS y1993,
       cells[1994] AS y1994, cells[1995] AS y1995, cells[1996] AS y1996, cells[1997] AS y1997,
       cells[1998] AS y1998, cells[1999] AS y1999, cells[2000] AS y2000, cells[2001] AS y2001,
       cells[2002] AS y2002, cells[2003] AS y2003, cells[2004] AS y2004, cells[2005] AS y2005,
       cells[2006] AS y2006, cells[2007] AS y2007, cells[2008] AS y2008, cells[2009] AS y2009,
       cells[2010] AS y2010, cells[2011] AS y2011, cells[2012] AS y2012, cells[2013] AS y2013,
       cells[2014] AS y2014, cells[2015] AS y2015, cells[2016] AS y2016, cells[2017] AS y2017,
       cells[2018] AS y2018, cells[2019] AS y2019, cells[2020] AS y2020, cells[2021] AS y2021,
       cells[2022] AS y2022, cells[2023] AS y2023,
       other_years
FROM lines
