-- uses: sovereign_status
SELECT DISTINCT id AS country_id, type,
       (SELECT count(*) FROM subdivisions_raw WHERE country_code_alpha2 = id) AS line_count
FROM sovereign_status
