SELECT line_id, country_code_alpha2, subdivision_code, subdivision_name, parent_subdivision
FROM subdivisions_raw
