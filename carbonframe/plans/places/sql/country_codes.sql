SELECT DISTINCT country_code_alpha2 AS id FROM countries_raw
WHERE country_code_alpha2 IN (SELECT country_code FROM sovereignty_raw WHERE country_code <> '')
