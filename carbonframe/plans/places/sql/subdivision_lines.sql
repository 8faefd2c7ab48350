SELECT line_id, subdivision_code AS id, nullif(subdivision_name, '') AS name,
       coalesce(nullif(parent_subdivision, ''), nullif(country_code_alpha2, '')) AS is_part_of,
       if(parent_subdivision <> '', 'adm2', 'adm1') AS type
FROM subdivisions_raw WHERE subdivision_code <> ''
