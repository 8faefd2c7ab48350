SELECT line_id, file_no, country_code, location_code, name, name_wo_diacritics, subdiv
FROM locations_raw
WHERE country_code IN ('XA', 'XB') OR country_code IN (SELECT id FROM actor WHERE type = 'country')
