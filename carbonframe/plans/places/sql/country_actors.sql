-- uses: sovereign_status
WITH listed AS (
    SELECT DISTINCT country_code_alpha2 AS id, nullif(name_short, '') AS name,
           nullif(country_code_alpha3, ''), nullif(numeric_code, ''), nullif(name_long, '')
    FROM countries_raw
)
SELECT id, name, NULL::VARCHAR AS is_part_of, type, sovereign_code,
       'codebook:countries' AS datasource_id
FROM listed JOIN sovereign_status USING (id)
