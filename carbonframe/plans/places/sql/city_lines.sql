SELECT file_no, line_id, country_code || location_code AS id,
       nullif(name_wo_diacritics, '') AS name, nullif(l.name, '') AS local_name,
       coalesce(l.subdiv, '') AS subdiv,
       country_code || if(l.subdiv <> '', '-' || l.subdiv, '') AS is_part_of
FROM locations_raw l WHERE country_code <> '' AND location_code <> ''
