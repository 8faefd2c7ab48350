SELECT DISTINCT country_code AS id,
       if(lower(is_independent) = 'true', 'country', 'territory') AS type,
       nullif(sovereign_country_code, '') AS sovereign_code
FROM sovereignty_raw WHERE country_code <> ''
